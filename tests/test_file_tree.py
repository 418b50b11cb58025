"""Lines of a file tree, against plain Python."""

from __future__ import annotations

import os
import tempfile

from playmart.plans.jobs import load_catalogue_files
from playmart.sources.lines import read_json_tree


def _tree() -> tuple[str, list[tuple[str, int, str]]]:
    root = tempfile.mkdtemp(prefix="tree-")
    texts = {f"a/{k % 7}/{k}.json": f'{{"k": {k}}}\n' + "\n" * (k % 3) for k in range(300)}
    texts |= {"top.json": "no newline at the end", "a/empty.json": "", "a/b c/é.json": "é\r\n\nlast\n"}
    texts |= {"a/large.json": "".join("x" * (k * 37 % 90) + "\n" for k in range(900)), "a/even.json": ("y" * 99 + "\n") * 50}
    skipped = ["a/notes.txt", "a/0.json.bak", "a/_part.json", "_tmp/x.json", "a/.hidden/x.json"]
    for path, text in texts.items() | {(path, "skipped\n") for path in skipped}:
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = [(p, n, line) for p, text in texts.items() for n, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    return root, sorted(rows)


def test_every_line_with_its_number_however_files_are_cut(spark):
    root, expected = _tree()
    for part_bytes in (64 << 20, 1000, 100):
        assert sorted(map(tuple, read_json_tree(spark, root, part_bytes=part_bytes).collect())) == expected


def test_small_files_share_tasks(spark):
    root, _ = _tree()
    assert read_json_tree(spark, f"file://{root}").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_the_driver_holds_no_list_of_files(spark):
    root, _ = _tree()
    assert not read_json_tree(spark, root).inputFiles()


def test_catalogue_from_a_tree_of_files(spark):
    root = tempfile.mkdtemp(prefix="songs-")
    # Made-up songs; the second record of a file doesn't count, and one file lacks a key.
    song = '{"num_songs": 1, "artist_id": "AR%d", "artist_latitude": null, "artist_longitude": null, "artist_location": "", "artist_name": "A", "song_id": "SO%d", "title": "T", "duration": 1.5%s}\n'
    for k in range(40):
        os.makedirs(f"{root}/{k % 5}", exist_ok=True)
        with open(f"{root}/{k % 5}/{k}.json", "w", encoding="utf-8") as file:
            file.write(song % (k % 3, k, "" if k == 7 else f', "year": {990 + k}') + song % (9, 100 + k, ', "year": 2000'))
    load = load_catalogue_files(spark, root)
    assert {(r.song_id, r.year) for r in load.songs.collect()} == {(f"SO{k}", 990 + k if k >= 10 else None) for k in range(40) if k != 7}
    assert load.artists.count() == 3 and load.years_nulled == 9
    assert [(r.file_path, r.missing_keys) for r in load.skipped.collect()] == [("2/7.json", ["year"])]
