"""Operators judged by what they find: languages held out, neighbours, similar lines, dated lists."""

import datetime as dt

import numpy as np
import pytest

from driverlens.llm import language, line_dedup, neighbours, url_filter
from driverlens.llm.components import connected_components


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    found = language.identify(docs.where("doc_id % 4 = 2"), model).where("lang is not null and length(text) > 200").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("日",)], "text string")
    assert [r["lang_pred"] == "und" for r in language.identify(odd, model).collect()] == [True, True, True, False]
    nothing = language.train(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify(docs.limit(5), nothing).collect()} == {"und"}


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[200:700] = points[200]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    exact = points.astype(np.float64)
    right = 0
    for query in range(0, 1500, 50):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([far[r[1]] for r in own], [r[2] for r in own])
        right += len({r[1] for r in own} & set(best.tolist()))
    assert right / 300 >= 0.9
    assert neighbours.nearest_neighbours(vectors.where("false"), vectors).count() == 0


def test_every_query_in_tight_clusters_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 8)) * 100
    points = np.repeat(centres, 12, axis=0) + rng.normal(size=(3600, 8)) * 1e-3
    points = np.vstack([points, rng.normal(size=(9, 8)) * 300])  # and some far from all others
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    queries = vectors.where("vec_id % 20 = 0 or vec_id >= 3600")
    found = neighbours.nearest_neighbours(vectors, queries).groupBy("query_id").count().collect()
    assert len(found) == 189 and {r["count"] for r in found} == {10}


@pytest.mark.parametrize("vectors", [200_000, 1_000_000])
def test_trees_for_many_vectors_have_small_leaves(vectors):
    points = np.random.default_rng(7).normal(size=(20_000, 4))
    leaf_rows = max(2, neighbours.LEAF_ROWS * len(points) // vectors)
    sizes = np.bincount(neighbours.KMeansTree(points, leaf_rows).leaf_of(points))
    assert sizes.sum() == 20_000 and np.median(sizes[sizes > 0]) <= leaf_rows


def test_repeated_and_similar_lines_go(spark):
    line = "the quick brown fox jumps over the lazy dog and runs along the river until the evening comes again"
    near = line.replace("evening", "morning")
    docs = [(1, f"{line}\n\nfirst"), (2, f"{near}\nsecond"), (3, None), (4, ""), (5, "third\nthird\n"), (6, line)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found} == {
        1: (f"{line}\n\nfirst", 2, 0), 2: ("second", 2, 1), 3: (None, 0, 0), 4: ("", 0, 0), 5: ("third\n", 2, 1), 6: ("", 1, 1),
    }


def test_similar_lines_against_all_pairs(spark, data_root):
    lines = line_dedup.text_lines(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")).dropDuplicates(["line_key"])
    sets = {r["line_key"]: {r["line"][at : at + 8] for at in range(len(r["line"]))} for r in lines.collect()}
    wanted = {(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    group = {r["node"]: r["component"] for r in connected_components(line_dedup.similar_lines(lines)).collect()}
    joined = [group.get(a, a) == group.get(b, b) for a, b in wanted]
    assert wanted and np.mean(joined) >= 0.95


def test_lines_that_differ_late_in_a_word_stay(spark):
    # Made up for the test.
    lines = ["https://a.example/one", "https://b.example.org/two", "2024-01-05T10:11:12", "2024-01-29T23:48:57", "Andththwhes.", "Andththwhwh.", "ភាសាខ្មែរជាភាសាផ្លូវការ", "ភាសាខ្មែរមានអក្សរច្រើន"]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(lines))


def test_lines_of_rows_that_share_an_id(spark):
    docs = [(1, "one own line\nshared"), (1, "another line\nshared"), (None, "shared"), (None, "a third line"), (2, "shared")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted(r["text"] for r in found) == ["", "a third line", "another line", "one own line", "shared"]
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_twins_among_many_lines_of_one_template(spark):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9))
    template, lines = [word() for _ in range(17)], []
    for _ in range(1000):
        own = [word() for _ in range(6)]
        lines += [" ".join([*own, *template]), " ".join([*own, *template[:-1], word()])]
    texts = spark.createDataFrame(list(enumerate(lines)), "line_key bigint, line string")
    group = {r["node"]: r["component"] for r in connected_components(line_dedup.similar_lines(texts)).collect()}
    assert [group.get(i) for i in range(2000)] == [i - i % 2 for i in range(2000)]


def test_buckets_of_a_single_line_are_never_written(spark, monkeypatch):
    written = []
    monkeypatch.setattr(line_dedup, "materialize", lambda table: written.append(table.count()) or table)
    lines = ["nothing here resembles it", "another sentence altogether", "twice said, said twice", "twice said, said twice"]
    texts = spark.createDataFrame([(hash(line), line) for line in lines], "line_key bigint, line string")
    assert line_dedup.shared_buckets(texts).count() == 0 and written == [0]
    near = texts.union(spark.createDataFrame([(1, "twice said, said twice.")], texts.schema))
    hubs = line_dedup.shared_buckets(near).collect()
    assert {r["line_key"] for r in hubs} == {1, hash(lines[2])} and {r["hub"] for r in hubs} == {hash(lines[2])}
    assert written[1:] == [len(hubs)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_entries_hold_from_their_date(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("Example.com/", True, day(5)), ("example.com", False, day(10)), ("a.example.com/x", True, day(1)), (None, True, day(1))]
    urls = [("https://a.example.com/y", day(4), None), ("https://a.example.com/y", day(5), "example.com"), ("http://example.com", day(10), None)]
    urls += [("http://u@a.example.com:80/x/z?q#f", day(6), "a.example.com/x"), ("http://notexample.com/", day(6), None), (None, day(6), None), ("no url", day(6), None)]
    captures = spark.createDataFrame(urls * 2, "url string, fetched_at timestamp, wanted string")
    found = url_filter.match_captures(captures, spark.createDataFrame(entries, "entry string, listed boolean, dated timestamp")).collect()
    assert len(found) == 14 and all(r["entry"] == r["wanted"] and r["blocked"] == (r["wanted"] is not None) for r in found)
