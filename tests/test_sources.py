"""Readers and writers: round trips with awkward titles, and malformed input skipped and counted."""

from __future__ import annotations

import bz2
import os
import random
from hypothesis import strategies as st

from topiclinks.sources import csv_tables

AWKWARD = ["a),(b;c", "NULL", "back\\", "A,_B_(é)", "O'Neil", '"Heroes"', "line\nbreak", "tab\there", "Ωmega"]


def _sql_string(s: str) -> str:
    out = s.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"').replace("\n", "\\n").replace("\t", "\\t")
    out = out.replace("\r", "\\r").replace("\x1a", "\\Z")
    return f"'{out}'"


def _page_tuple(i: int, title: str | None) -> str:
    t = "NULL" if title is None else _sql_string(title)
    return f"({i},0,{t},'',0,1,0.5,'20200101000000',NULL,{i + 100},{len(title or '')},'wikitext',NULL)"


def _xml_page(pid, title, text, redirect=None):
    esc = (lambda s: s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;"))
    red = f'    <redirect title="{esc(redirect)}" />\n' if redirect else ""
    body = '      <text deleted="deleted" />\n' if text is None else \
        f'      <text xml:space="preserve">{esc(text)}</text>\n'
    return (f"  <page>\n    <title>{esc(title)}</title>\n    <ns>0</ns>\n    <id>{pid}</id>\n{red}"
            f"    <revision>\n      <id>{pid * 10}</id>\n      <timestamp>2020-01-02T03:04:05Z</timestamp>\n"
            f"{body}    </revision>\n  </page>\n")


def test_csv_roundtrip_keeps_awkward_titles(spark, tmp_path):
    rows = [(i, t, i * 10, "article") for i, t in enumerate(AWKWARD + ["  spaced  ", "a\\,b"])]
    df = spark.createDataFrame(rows, "page_id bigint, page_title string, page_len bigint, kind string")
    for parts in (1, 7):
        path = str(tmp_path / f"p{parts}")
        csv_tables.write_csv_table(df, path, parts)
        back = csv_tables.read_csv_table(spark, path, "page_id bigint, page_title string, page_len bigint, "
                                                      "kind string")
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_large_file_with_line_breaks_in_quotes_is_read_by_many_tasks(spark, tmp_path):
    rng = random.Random(1)

    def text() -> str:  # made up to be hard to cut
        return "".join(rng.choice(["a", "é", '"', '""', ",", "\n", "\n\n", "\r\n", " ", "x" * 30]) for _ in range(rng.randint(1, 12)))

    rows = [(i, text(), None if i % 9 == 0 else text(), i / 4) for i in range(400)]
    schema = "id long, title string, note string, weight double"
    csv_tables.write_csv_table(spark.createDataFrame(rows, schema), str(tmp_path / "run a"), parts=2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert csv_tables._largest_file(spark, str(tmp_path / "run a")) > 10 * 700
        got = csv_tables.read_csv_table(spark, str(tmp_path / "run a"), schema)
        assert sorted(map(tuple, got.collect())) == rows
        assert spark.read.text(str(tmp_path / "run a")).rdd.getNumPartitions() > 20
        parts = csv_tables.union_parts(spark, str(tmp_path / "run a"), schema)
        assert {r.run for r in parts.collect()} == {"run a"} and parts.count() == 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_edge_list_with_repeated_headers(spark, tmp_path):
    path = tmp_path / "edges.csv"
    path.write_text("from_page_id,to_page_id,sims\n1,2,1.0\n2,3,1.0\nfrom_page_id,to_page_id,sims\n"
                    "3,1,1.0\nx,1,1.0\n4,,1.0\n1,2,1.0\n", encoding="utf-8")
    edges, skipped = csv_tables.read_edge_list(spark, str(path))
    assert sorted(map(tuple, edges.collect())) == [(1, 2, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0)]
    assert skipped.count() == 2


def test_union_parts_takes_run_from_folder(spark, tmp_path):
    for run, rows in (("run_a", [(1, 0), (2, 1), (2, 1)]), ("k means+é 5%", [(1, 5)])):
        df = spark.createDataFrame(rows, "page_id bigint, cluster int")
        csv_tables.write_csv_table(df, str(tmp_path / "runs" / run), parts=2)
    got = csv_tables.union_parts(spark, str(tmp_path / "runs" / "*"), "page_id bigint, cluster int")
    assert sorted(map(tuple, got.collect())) == [("k means+é 5%", 1, 5), ("run_a", 1, 0), ("run_a", 2, 1),
                                                 ("run_a", 2, 1)]


_TITLE_CHARS = st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00")
