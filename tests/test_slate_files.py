"""Slate files with differing headers, read from event folders."""

from __future__ import annotations

import datetime as dt

from helpers import sorted_rows

from teebox.plans.slate_files import read_slate_files


def test_columns_are_matched_by_name(spark, tmp_path):
    one, two = tmp_path / "Top" / "2024-04-14 A+B & Çup 100%", tmp_path / "Top" / "undated"
    for folder in (one, two):
        folder.mkdir(parents=True)
    (one / "DKSalaries.csv").write_text('salary,row_id,name\n9000,1," Lee, ""Al"" \\ "\n,2,"two\nlines"\n', encoding="utf-8")
    (two / "DKSalaries.csv").write_text('name,extra,salary,row_id\nBo,x,8000,3\n"",y,7000,4\n', encoding="utf-8")
    (one / "contest-standings-1.csv").write_text('"row_id","player","fpts"\n5,Ángel,1.5\n', encoding="utf-8-sig")
    (two / "entries_upload.csv").write_text("g2,g1,entry_index,row_id\n22,11,1,6\n", encoding="utf-8")
    (two / "projections_x.csv").write_text("row_id,fpts\n", encoding="utf-8")
    (two / "odds_pn.csv").write_text("Bo,+100\n", encoding="utf-8")
    found = read_slate_files(spark, str(tmp_path))
    assert sorted_rows(found, "row_id", "family", "name", "salary", "fpts", "entry_index", "g1", "g2", "g3") == [
        (1, "salaries", ' Lee, "Al" \\ ', 9000, None, None, None, None, None), (2, "salaries", "two\nlines", None, None, None, None, None, None),
        (3, "salaries", "Bo", 8000, None, None, None, None, None), (4, "salaries", None, 7000, None, None, None, None, None),
        (5, "standings", "Ángel", None, 1.5, None, None, None, None), (6, "lineups", None, None, None, 1, 11, 22, None)]
    assert sorted_rows(found.where("row_id in (1, 6)"), "source_file", "folder_date", "folder_event") == [
        ("Top/2024-04-14 A+B & Çup 100%/DKSalaries.csv", dt.date(2024, 4, 14), "A+B & Çup 100%"), ("Top/undated/entries_upload.csv", None, "")]


def test_paths_are_read_once_per_file(spark, tmp_path):
    (tmp_path / "Top" / "2024-04-14 Open").mkdir(parents=True)
    (tmp_path / "Top" / "2024-04-14 Open" / "DKSalaries.csv").write_text("row_id,name\n1,Lee\n")
    plan = read_slate_files(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "DKSalaries" not in plan
