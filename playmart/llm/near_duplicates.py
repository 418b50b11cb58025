"""Groups of near-duplicate documents, by a multi-index join of MinHash signatures.

A document is the set of its word shingles and is signed with 64 MinHash symbols
of 16 bits.  Two documents are candidates when at most 31 symbols differ.  For
sets of similarity 0.75, 16 symbols differ on average and 3.5 is the standard
deviation, so fewer than one such pair in 20,000 lies beyond.  The signature is cut into 16 chunks of four symbols.  By the
pigeonhole principle, 31 differing symbols leave a chunk with at most one of
them, so a document is filed under every three symbols of each chunk, and each
candidate pair meets under at least one of these 64 keys.

Links are confirmed on the full shingle sets.  No group is expanded into pairs:

1. Documents with equal sets form a class with one representative.
2. Under each key, documents are compared with the smallest one only.
3. Documents under crowded keys may share little but a frequent passage.  They are
   filed anew, under those of their rarest shingles of which linked sets share one,
   and compared with the most typical member of the largest component there.
4. Documents that a key brings together but that are not yet connected are
   compared in tiles of bounded size: those outside the largest component of the
   key against all others under it.  Signatures go first; full sets are sent only to the
   tiles, and for the documents, where two signatures are close.  A tile returns only
   links, and of those no more than connect its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import by_text_size
from playmart.llm.shingles import MIX, minhash, mix, shingle_sets
from playmart.llm.storage import saved
from playmart.operators.graph import connected_components
from playmart.operators.membership import listed

SYMBOLS, CHUNK = 64, 4
#: One differing symbol is allowed in a chunk; two in every chunk is the first distance that may be missed.
DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
TILE = 256  # documents on either side of a comparison
PAIRS = 100_000  # signature pairs compared at once
SIZE_STEP = 1.05  # between classes of set sizes
SHINGLE_KEY = -(2**63)  # the sign sets keys made of shingles apart from those made of symbols


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            offsets, hashes = shingle_sets(batch.column("text"), width)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ salt))]) for salt in (np.uint64(0), MIX)]
            signature = minhash(offsets, hashes, SYMBOLS)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "own_id": batch.column("own_id"),
                    "n_shingles": pa.array(np.diff(offsets)),
                    "set_a": pa.array((sums[0][offsets[1:]] - sums[0][offsets[:-1]]).view(np.int64)),
                    "set_b": pa.array((sums[1][offsets[1:]] - sums[1][offsets[:-1]]).view(np.int64)),
                    "signature": pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(2 * SYMBOLS), batch.num_rows, [None, pa.py_buffer(signature.astype("<u2").tobytes())]
                    ).cast(pa.binary()),
                }
            )

    return sign


def _symbols(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), SYMBOLS)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document under its 64 keys: three of the four symbols of a chunk, and which three."""
    for batch in batches:
        symbols = _symbols(batch.column("signature")).astype(np.int64)
        doc_ids = batch.column("doc_id")
        for chunk in range(0, SYMBOLS, CHUNK):
            for left_out in range(CHUNK):
                a, b, c = (symbols[:, chunk + k] for k in range(CHUNK) if k != left_out)
                key = np.int64(chunk + left_out) << 48 | a << 32 | b << 16 | c
                yield pa.record_batch({"key": pa.array(key), "doc_id": doc_ids})


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures differ in at most DISTANCE symbols."""
    for batch in batches:
        differ = (_symbols(batch.column("sign_a")) != _symbols(batch.column("sign_b"))).sum(axis=1)
        near = pa.array(differ <= DISTANCE)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(near)


def _shingle_lists(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            offsets, hashes = shingle_sets(batch.column("text"), width)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": lists})

    return shingle


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of whole tiles from batches sorted by tile, many tiles at a time."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        tile = table.column("tile").to_numpy()
        cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
        yield table.slice(0, cut)
        kept = table.slice(cut).combine_chunks()
    if kept is not None:
        yield kept


def _first_key(equal: np.ndarray) -> np.ndarray:
    """For (pairs, SYMBOLS) agreeing symbols, the first of the 64 keys that both documents are filed under."""
    chunks = equal.reshape(len(equal), SYMBOLS // CHUNK, CHUNK)
    chunk = (chunks.sum(axis=2) >= CHUNK - 1).argmax(axis=1)
    return CHUNK * chunk + (~chunks[np.arange(len(equal)), chunk]).argmax(axis=1)


def _common(one: np.ndarray, sets: np.ndarray, offsets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number of shingles that the sorted set ``one`` shares with each of the sets ``others``."""
    sizes = offsets[others + 1] - offsets[others]
    before = np.cumsum(sizes) - sizes
    flat = sets[np.repeat(offsets[others] - before, sizes) + np.arange(int(sizes.sum()))]
    place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    return np.add.reduceat((one[place] == flat).astype(np.int64), before)


def _close_rows(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (left, right) of one tile with close signatures and different components, many at a time.

    A pair counts under the first key of symbols that both documents share, under each key made of a
    shingle, and once where both are outside the largest component.
    """
    tile, key, doc, component, small, is_left = (
        table.column(c).to_numpy() for c in ("tile", "key_number", "doc_id", "component", "small", "is_left")
    )
    symbols = _symbols(table.column("signature").combine_chunks())
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    first = np.searchsorted(tile[right], tile[left], "left")
    count = np.searchsorted(tile[right], tile[left], "right") - first
    ends = np.cumsum(count)
    for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        pair = np.arange(start, min(start + PAIRS, int(ends[-1])))
        row = np.searchsorted(ends, pair, "right")
        a, b = left[row], right[first[row] + pair - (ends - count)[row]]
        apart = (component[a] != component[b]) & (~small[b] | (doc[a] < doc[b]))
        a, b = a[apart], b[apart]
        equal = symbols[a] == symbols[b]
        near = equal.sum(axis=1) >= SYMBOLS - DISTANCE
        a, b, equal = a[near], b[near], equal[near]
        here = (key[a] < 0) | (_first_key(equal) == key[a])
        yield a[here], b[here]


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of tiles that are part of a close pair."""
    for table in _tiles(batches):
        if table.num_rows:
            paired = np.zeros(table.num_rows, bool)
            for a, b in _close_rows(table):
                paired[a] = paired[b] = True
            yield from table.filter(pa.array(paired)).to_batches()


def _connect(percent: int):
    """Links that connect the documents of a tile that are in different components."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tiles(batches):
            if not table.num_rows:
                continue
            tile, doc, component = (table.column(c).to_numpy() for c in ("tile", "doc_id", "component"))
            lists = table.column("shingles").combine_chunks()
            offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy())).astype(np.int64)
            sets = lists.flatten().to_numpy().view(np.uint64)
            component = component.copy()
            links: list[tuple[int, int]] = []
            for a, b in _close_rows(table):
                for one, others in zip(*_runs(a, b)):
                    others = others[component[others] != component[one]]
                    if not len(others):
                        continue
                    own = sets[offsets[one] : offsets[one + 1]]
                    common = _common(own, sets, offsets, others)
                    union = len(own) + offsets[others + 1] - offsets[others] - common
                    linked = others[100 * common >= percent * union]
                    here = component[slice(*np.searchsorted(tile, [tile[one], tile[one] + 1]))]
                    for other in linked:
                        if component[other] != component[one]:
                            links.append((int(doc[one]), int(doc[other])))
                            here[here == component[other]] = component[one]
            if links:
                src, dst = zip(*links)
                yield pa.record_batch({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return connect


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each value of the ascending ``a`` and the part of ``b`` beside it."""
    if not len(a):
        return a, []
    starts = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
    return a[starts], np.split(b, starts[1:])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    with_sets = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    compared = with_sets.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return compared.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def _close_pairs(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) with close signatures."""
    return (
        pairs.join(signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("sign_a")), "a")
        .join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("sign_b")), "b")
        .mapInArrow(_close, "a long, b long")
    )


def _mixed_keys(placed: DataFrame) -> DataFrame:
    """Keys whose documents are in different components: key, n (documents), largest (component) and n_largest."""
    per_component = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_component.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("components"),
            F.sum("n").alias("n"),
            F.max(F.struct("n", "component")).alias("largest"),
        )
        .where("components > 1")
        .select("key", "n", F.col("largest.n").alias("n_largest"), F.col("largest.component").alias("largest"))
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")


def _rare_shingles(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The documents of ``crowd`` under keys made of their rarest shingles: key, doc_id and typical.

    The sizes of two sets give the least number of shingles that they share if they are linked.  So, in one order of all
    shingles, rarest first, the first shared one stands so early in both that at least as many can follow.  Each
    document is filed under its shingles up to that place, for every class of sizes that its partner may have.
    Shingles that no other document has come first and bring none together.  Of ``typical`` documents, many
    others have the shingles.
    """
    shingles = sets.join(crowd, "doc_id", "left_semi").select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = F.array_sort(F.collect_list(F.struct("n", "shingle")))
    found = shingles.join(shared, "shingle").groupBy("doc_id", "size").agg(rarest.alias("shared"), F.sum("n").alias("total"))
    own, other = _size_class(F.col("size")), F.col("other")
    partners = F.sequence(_size_class(F.ceil(F.col("size") * percent / 100)), _size_class(F.floor(F.col("size") * 100 / percent)))
    smallest = F.greatest(F.floor(F.pow(F.lit(SIZE_STEP), other)) - 1, F.lit(1))
    least = F.ceil(percent * (F.col("size") + smallest) / (100 + percent) - 1e-6)
    rows = (
        found.withColumn("other", F.explode(partners))
        .withColumn("length", (F.size("shared") + 1 - least).cast("int"))
        .where("length > 0")
        .withColumn("first", F.explode(F.slice("shared", 1, F.col("length"))))
        .select(
            F.xxhash64("first.shingle", F.least(own, other), F.greatest(own, other)).bitwiseOR(F.lit(SHINGLE_KEY)).alias("key"),
            "doc_id",
            (F.col("total") / F.col("size")).alias("typical"),
            own.alias("own"),
            "other",
        )
    )
    # Where all documents of a key are of one class and look for partners of another, there are none.
    met = rows.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.min("other").alias("least"), F.max("other").alias("most"))
    return rows.join(met.where("low = least AND high = most"), "key").select("key", "doc_id", "typical")


def _filed_by_shingles(filed: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """(``filed`` without crowded keys of several components, the documents of those keys under their rarest shingles)."""
    placed = filed.select("key", "doc_id").join(components, "doc_id")
    crowded = saved(_mixed_keys(placed).where(F.col("n") > TILE).select("key"), "crowded-keys")
    if crowded.isEmpty():
        return filed, None
    crowd = filed.join(crowded, "key", "left_semi").select("doc_id").distinct()
    return filed.join(crowded, "key", "left_anti"), saved(_rare_shingles(crowd, sets, percent), "rare-shingles")


def _with_leaders(rare: DataFrame, components: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``components`` after comparing documents with the most typical one of the largest component under each key."""
    placed = rare.join(components, "doc_id")
    rows = placed.join(_mixed_keys(placed), "key")
    leaders = rows.where("component = largest").groupBy("key").agg(F.max_by("doc_id", F.struct("typical", "doc_id")).alias("a"))
    pairs = rows.where("component != largest").join(leaders, "key").select("a", F.col("doc_id").alias("b")).distinct()
    return saved(_merged(components, _confirm(_close_pairs(pairs, signatures), sets, percent)), "components")


def _links_between(filed: DataFrame, components: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) that connect documents under a common key but in different components."""
    placed = filed.select("key", "doc_id").join(components, "doc_id")
    rows = (
        placed.join(_mixed_keys(placed), "key")
        .withColumn("key_number", F.shiftright("key", 48).cast("int"))
        .withColumn("small", F.col("component") != F.col("largest"))
        .withColumn("lefts", F.ceil((F.col("n") - F.col("n_largest")) / TILE).cast("int"))
        .withColumn("rights", F.ceil(F.col("n") / TILE).cast("int"))
    )
    own = lambda parts: F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")
    columns = ["key_number", "doc_id", "component", "small"]
    left = rows.where("small").select(
        "key", own("lefts").alias("i"), F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("j"), F.lit(True).alias("is_left"), *columns
    )
    right = rows.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("i"), own("rights").alias("j"), F.lit(False).alias("is_left"), *columns
    )
    tiled = left.unionByName(right).select(F.xxhash64("key", "i", "j").alias("tile"), "is_left", *columns)
    signed = tiled.join(signatures, "doc_id")
    close = saved(signed.repartition("tile").sortWithinPartitions("tile").mapInArrow(_with_partners, signed.schema), "close-rows")
    return close.join(sets, "doc_id").repartition("tile").sortWithinPartitions("tile").mapInArrow(_connect(percent), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The group of every document, linked by shingle sets with ``percent`` or more in common.

    Words are runs without ASCII white space, with A-Z in lower case; shingles
    have ``width`` words.  A text of fewer words is one shingle, and a text
    without words (or null) is linked with nothing.  Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether that is this document).  A row without a doc_id
    forms no group: its component_id is null and it is kept.  Rows of one doc_id
    with different texts are grouped each by its own text.
    """
    # Rows go by a hash of id and text, so that each text of a repeated id counts.
    own_id = F.col("doc_id").cast("long")
    docs = docs.select(F.when(own_id.isNotNull(), F.xxhash64(own_id, "text")).alias("doc_id"), own_id.alias("own_id"), "text")
    schema = "doc_id long, own_id long, n_shingles long, set_a long, set_b long, signature binary"
    signed = saved(docs.mapInArrow(_sign(width), schema), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.min("own_id").alias("smallest"))
    signatures = saved(
        named.join(classes.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"], "left_semi")
        .select("doc_id", "signature")
        .dropDuplicates(["doc_id"]),
        "representatives",
    )

    keys = signatures.mapInArrow(_file, "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")).where("n > 1")
    filed = saved(keys.join(shared, "key").select("key", "doc_id", "first_id"), "shared-keys")
    members = saved(filed.select("doc_id").distinct(), "members")
    sets = saved(
        listed(docs.select("doc_id", "text"), F.col("doc_id"), members).mapInArrow(_shingle_lists(width), "doc_id long, shingles array<long>"),
        "shingle-sets",
    )

    to_first = filed.where("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    components = saved(_merged(members.select("doc_id", F.col("doc_id").alias("component")), _confirm(_close_pairs(to_first, signatures), sets, percent)), "components")
    filed, rare = _filed_by_shingles(filed, components, sets, percent)
    if rare is not None:
        components = _with_leaders(rare, components, signatures, sets, percent)
        filed = filed.select("key", "doc_id").unionByName(rare.select("key", "doc_id"))
    components = _merged(components, _links_between(filed, components, signatures, sets, percent))

    placed = classes.join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "first_id"))
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    grouped = placed.join(names, "component").select(*same, "component_id")
    return (
        signed.drop("doc_id")
        .withColumnRenamed("own_id", "doc_id")
        .join(grouped, same, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (doc_id, component) after joining those that ``links`` connect."""
    edges = saved(
        links.join(components.select(F.col("doc_id").alias("src"), F.col("component").alias("from")), "src")
        .join(components.select(F.col("doc_id").alias("dst"), F.col("component").alias("to")), "dst")
        .where(F.col("from") != F.col("to"))
        .select(F.col("from").alias("src"), F.col("to").alias("dst"))
        .distinct(),
        "links",
    )
    if edges.isEmpty():
        return components
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    renamed = connected_components(ends, edges).select(F.col("id").alias("component"), F.col("component").alias("joined"))
    return components.join(renamed, "component", "left").select("doc_id", F.coalesce("joined", "component").alias("component"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all of ``documents``: five-word shingles, similarity 0.75 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
