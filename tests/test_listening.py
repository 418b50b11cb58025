"""Co-listening, graph and sketch reports against brute-force computations.

The fact rows come from the reference SQL of the star schema (DuckDB); the
expected graphs, ranks and counts are computed here in plain Python.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from playmart.operators.graph import connected_components, pagerank
from playmart.plans import listening
from playmart.plans.reference_sql import over_star_views
from tests.conftest import assert_same_bag, data_dir


@pytest.fixture(scope="module")
def fact_rows(duck):
    sql = over_star_views("SELECT id, start_time, user_id, session_id, song_id, artist_id FROM songplays")
    return duck.execute(sql).fetchall()


def test_co_listened_artists_matches_sql(spark, duck):
    actual = listening.co_listened_artists(spark, data_dir("sf0.01")).collect()
    expected = duck.execute(over_star_views(listening.CO_LISTENED_ARTISTS_SQL)).fetchall()
    assert expected
    assert_same_bag(actual, expected, "co_listened_artists")


@pytest.mark.parametrize("tile", [1, 2, 7])
def test_co_listened_pairs_same_for_any_tiling(spark, duck, tile):
    """Small tiles split every session into many blocks; the pairs must not change."""
    fact = listening._fact(spark, data_dir("sf0.01"))
    actual = listening.co_listened_pairs(fact, tile=tile).collect()
    expected = duck.execute(over_star_views(listening.CO_LISTENED_ARTISTS_SQL)).fetchall()
    assert_same_bag(actual, expected, f"co_listened_pairs tile={tile}")


def _components_brute_force(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = []
    for group in members.values():
        root = min(group)
        out.extend((n, root, len(group)) for n in group)
    return out


def test_artist_components_match_union_find(spark, fact_rows):
    nodes = {r[5] for r in fact_rows if r[5] is not None}
    sessions = defaultdict(set)
    for _, _, user, session, _, artist in fact_rows:
        if user is not None and session is not None and artist is not None:
            sessions[(user, session)].add(artist)
    edges = [(a, b) for group in sessions.values() for a in group for b in group if a < b]
    expected = _components_brute_force(nodes, edges)
    actual = listening.artist_co_listen_components(spark, data_dir("sf0.01")).collect()
    assert_same_bag(actual, expected, "artist_co_listen_components")
    assert any(size > 1 for _, _, size in expected)


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    # A path graph needs many label-propagation rounds; star contraction needs few.
    n = 200
    edges = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    vertices = spark.createDataFrame([(f"v{i:04d}",) for i in range(n)] + [("lonely",), ("v0005",)], "id string")
    rows = connected_components(vertices, edges).collect()
    assert len(rows) == n + 1
    assert {(r.component, r.size) for r in rows if r.id != "lonely"} == {("v0000", n)}
    assert [(r.component, r.size) for r in rows if r.id == "lonely"] == [("lonely", 1)]


def _pagerank_brute_force(nodes, weights, damping=0.85, iterations=1000):
    n = len(nodes)
    out = Counter()
    for (u, _), w in weights.items():
        out[u] += w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(iterations):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for (u, v), w in weights.items():
            nxt[v] += damping * rank[u] * w / out[u]
        change = sum(abs(nxt[v] - rank[v]) for v in nodes)
        rank = nxt
        if change < 1e-14:
            break
    return rank


def test_song_pagerank_matches_power_iteration(spark, fact_rows):
    kept = [r for r in fact_rows if r[4] is not None and r[2] is not None and r[3] is not None]
    by_session = defaultdict(list)
    for rid, start, user, session, song, _ in kept:
        by_session[(user, session)].append((start, rid, song))
    weights = Counter()
    for plays in by_session.values():
        plays.sort()
        for (_, _, a), (_, _, b) in zip(plays, plays[1:]):
            weights[(a, b)] += 1
    nodes = {r[4] for r in kept}
    expected = _pagerank_brute_force(nodes, weights)
    actual = {r.song_id: r.rank for r in listening.song_transition_pagerank(spark, data_dir("sf0.01")).collect()}
    assert set(actual) == nodes
    assert abs(sum(actual.values()) - 1.0) < 1e-9
    for song, rank in expected.items():
        assert actual[song] == pytest.approx(rank, rel=1e-6, abs=1e-12)


def test_pagerank_with_dangling_vertex(spark):
    edges = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 1.0), ("b", "c", 1.0)], "src string, dst string, weight double")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    actual = {r.id: r.rank for r in pagerank(vertices, edges).collect()}
    expected = _pagerank_brute_force({"a", "b", "c"}, {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 1})
    for v in expected:
        assert actual[v] == pytest.approx(expected[v], rel=1e-8)


def test_approx_daily_listeners_within_five_percent(spark, duck):
    sql = over_star_views(
        "SELECT CAST(start_time AS DATE), count(DISTINCT user_id) FROM plays WHERE user_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(duck.execute(sql).fetchall())
    actual = dict(listening.approx_daily_listeners(spark, data_dir("sf0.01")).collect())
    assert set(actual) == set(exact)
    for day, count in exact.items():
        assert abs(actual[day] - count) <= 0.05 * count


def test_approx_length_quantiles_rank_rule(spark, duck):
    sql = over_star_views("SELECT level, length FROM plays WHERE length IS NOT NULL")
    by_level = defaultdict(list)
    for level, length in duck.execute(sql).fetchall():
        by_level[level].append(length)
    rows = listening.approx_length_quantiles(spark, data_dir("sf0.01")).collect()
    assert {r.level for r in rows} == set(by_level)
    for r in rows:
        values = by_level[r.level]
        assert r.plays == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x <= v) / len(values)
            above = sum(1 for x in values if x >= v) / len(values)
            assert below >= q - 0.01 and above >= 1 - q - 0.01, (r.level, q, v)


def test_heavy_hitters_bounds(spark, fact_rows):
    songs = [r[4] for r in fact_rows if r[4] is not None]
    n = len(songs)
    exact = Counter(songs)
    actual = dict(listening.approx_heavy_hitter_songs(spark, data_dir("sf0.01")).collect())
    for song, count in exact.items():
        if count >= 0.01 * n:
            assert song in actual
        if count < 0.005 * n:
            assert song not in actual
    for song, est in actual.items():
        assert abs(est - exact[song]) <= 0.001 * n


def test_heavy_hitters_on_skewed_values(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [(f"cold{i}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = dict(listening.heavy_hitters(df, "v", share=0.01).collect())
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.001 * len(rows)


def test_pagerank_moves_numbers_instead_of_ids(spark, monkeypatch):
    ids = [f"SO{k:016d}" for k in range(6)]
    edges = spark.createDataFrame([(ids[k], ids[(k + 1) % 6], 1.0) for k in range(6)], "src string, dst string, weight double")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, eager=True: stored.append(dict(df.dtypes)) or checkpoint(df, eager))
    ranks = {r.id: r["rank"] for r in pagerank(spark.createDataFrame([(i,) for i in ids], "id string"), edges).collect()}
    assert sorted(ranks) == ids and all(abs(rank - 1 / 6) < 1e-9 for rank in ranks.values())
    of_rounds = [types for types in stored if "rank" in types or "_p" in types]
    assert len(of_rounds) > 2 and not any("string" in types.values() for types in of_rounds)
