"""Incremental link resolution ends in the batch result whatever the arrival order, and survives restarts."""

from __future__ import annotations

from topiclinks.operators import graph, links
from topiclinks.streaming import link_stream
from topiclinks.tablequeries import linkgraph, streams

PAGE_SCHEMA = "page_id bigint, page_namespace int, page_title string, page_is_redirect int, page_len bigint"
LINK_SCHEMA = "pl_from bigint, pl_namespace int, pl_title string, pl_from_namespace int"

PAGES = [(1, 0, "Alpha", 0, 1), (2, 0, "Beta", 0, 1), (3, 0, 'x"y', 1, 1), (4, 0, '"x""y"', 0, 1),
         (5, 0, '"q""z"', 0, 1), (10, 0, "B", 1, 1), (11, 0, "Multi", 1, 1), (12, 0, "Late", 1, 1)]

# Made-up link rows in arrival order: links to redirects come before the redirects' own rows,
# and "Multi" gains a second target only in the last batch.
BATCHES = [
    [(1, 0, "B", 0), (1, 0, "Multi", 0), (2, 0, "Late", 0), (2, 0, 'x"y', 0), (1, 0, 'q"z', 0)],
    [(10, 0, "Beta", 0), (11, 0, "Alpha", 0), (1, 0, "Beta", 0), (1, 0, "Beta", 0)],
    [(12, 0, "Alpha", 0), (2, 0, "Alpha", 0), (99, 0, "Alpha", 0)],
    [(11, 0, "Beta", 0), (3, 0, "Alpha", 0), (2, 0, "Multi", 0)],
]


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, LINK_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i}")


def _batch_edges(spark, batches):
    page = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    all_rows = [r for b in batches for r in b]
    return sorted(map(tuple, links.link_graph(page, spark.createDataFrame(all_rows, LINK_SCHEMA)).collect()))


def _stream(spark, folder, state_dir, checkpoint):
    page = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    state = link_stream.LinkStreamState(spark, page, state_dir)
    rows = link_stream.link_rows_stream(spark, folder + "/*")
    link_stream.start(spark, rows, state, checkpoint).awaitTermination()
    return state


def test_stream_matches_batch_after_each_arrival(spark, tmp_path):
    folder = str(tmp_path / "in")
    for upto in range(1, len(BATCHES) + 1):
        _write_batch(spark, folder, upto - 1, BATCHES[upto - 1])
        state = _stream(spark, folder, str(tmp_path / "state"), str(tmp_path / "ckpt"))
        got = sorted(map(tuple, state.edges().collect()))
        assert got == _batch_edges(spark, BATCHES[:upto]), upto
    # "Multi" is ambiguous by the end and resolves nowhere; "Late" and the redirect 'x"y' resolve
    # once their own rows arrive, ahead of the quoted-title fallback; 'q"z' resolves only through it.
    final = _batch_edges(spark, BATCHES)
    assert final == [(1, 2)] * 3 + [(1, 5)] + [(2, 1)] * 3
    counts = sorted(map(tuple, state.inlink_counts().collect()))
    page = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], LINK_SCHEMA)
    assert counts == sorted(map(tuple, graph.inlink_counts(links.link_graph(page, all_rows)).collect()))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    folder = str(tmp_path / "in")
    for i, rows in enumerate(BATCHES):
        _write_batch(spark, folder, i, rows)
    state = _stream(spark, folder, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    before = sorted(map(tuple, state.edges().collect()))
    # Replay batch 1 as a restart after a crash would: its folders are rewritten, not appended.
    batch = spark.createDataFrame(BATCHES[1], LINK_SCHEMA)
    state.process_batch(batch, 1)
    assert sorted(map(tuple, state.edges().collect())) == before == _batch_edges(spark, BATCHES)


def test_table_of_many_files_streams_like_one_file(spark, tiny, tmp_path):
    for name in ("page", "pagelinks"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got, want = (sorted(map(tuple, f(spark, str(folder)).collect())) for f, folder in (
        (streams.stream_resolved_edges, tmp_path), (linkgraph.drop_unresolved, tiny)))
    assert got == want and got
