"""Line dedup: repeated passages go, other lines stay."""

from __future__ import annotations

from teebox.llm import line_templates as lines


def unique(i, n=30):
    return " ".join(f"{chr(97 + (i * 7 + k) % 26)}{chr(97 + (i + k * k) % 26)}{chr(97 + i // 26)}q" for k in range(n))


def text_by_id(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, **options).collect()}


def test_only_the_first_line_of_a_passage_stays(spark):
    passage = unique(99, 55)
    rows = [(i, f"{unique(i)}\n{passage}\nshort line") for i in range(1, 9)]
    got = text_by_id(spark, rows)
    assert got.pop(1) == rows[0][1]
    assert got == {i: f"{unique(i)}\nshort line" for i in range(2, 9)}


def test_variable_fields_are_generalised(spark):
    # A made-up notice in which a name and numbers vary.
    notice = "This page was last changed on day {} by {} and may be read by all who like to know more about the town and its people".format
    rows = [(i, f"{notice(i * 11, name)}\n{unique(i)}") for i, name in enumerate(["anna", "bert", "carla", "dora"])]
    assert text_by_id(spark, rows) == {0: rows[0][1], **{i: unique(i) for i in (1, 2, 3)}}


def test_fields_lie_anywhere_and_in_short_lines(spark):
    # Made-up notices whose names vary at the start, in two places apart, and in a short line.
    early = "{} wrote this page for all who like to know more about the old town and its people and their many songs".format
    apart = "This page was begun by {} and may be read by all who like to know more about the old town where {} lives".format
    short = "Photo taken by {} last summer".format
    names = ["anna", "bert", "carla", "dora"]
    rows = [(i, "\n".join([early(n), apart(n, n + "s"), short(n), unique(i)])) for i, n in enumerate(names)]
    assert text_by_id(spark, rows) == {0: rows[0][1], **{i: unique(i) for i in (1, 2, 3)}}


def test_lines_that_differ_in_more_words_stay(spark):
    line = unique(5, 40).split()
    rows = [(0, " ".join(line)), (1, " ".join(["new"] * 5 + line[5:])), (2, " ".join(line[:36] + ["other"] * 4))]
    assert text_by_id(spark, rows) == {0: rows[0][1], 1: rows[1][1], 2: ""}


def test_lines_with_the_same_start_but_other_content_stay(spark):
    rows = [(i, "once upon a time " + unique(i, 26)) for i in range(20)]
    assert text_by_id(spark, rows) == dict(rows)


def test_odd_rows(spark):
    line = unique(3)
    rows = [(1, None, "a", 0), (2, "", "a", 0), (3, f"{line}\n{line}", "a", 0), (4, line, "a", 0), (4, line, "a", 0), (None, line, None, 0), (5, "x " * 200_000, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line string, n_lines int")
    out = lines.drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    got = sorted(((r.doc_id, r.text, r.n_dropped) for r in out.collect()), key=str)
    assert got == sorted([(1, None, 0), (2, "", 0), (3, "", 2), (4, "", 1), (4, "", 1), (None, line, 0), (5, rows[-1][1], 0)], key=str)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_templates_that_share_a_passage_are_all_found(spark):
    # Made-up lines that begin alike: the second half repeats the first half's templates with two other words.
    start = "all of these lines begin with the"
    body = lambda i: [f"w{i}x{k}" for k in range(14)]
    changed = lambda i: [*body(i)[:3], "new", *body(i)[4:10], "other", *body(i)[11:]]
    rows = [(i, f"{start} {' '.join(body(chr(97 + i)))}") for i in range(20)]
    rows += [(100 + i, f"{start} {' '.join(changed(chr(97 + i)))}") for i in range(20)]
    assert text_by_id(spark, rows) == {**dict(rows[:20]), **{100 + i: "" for i in range(20)}}


def test_each_line_is_split_into_words_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    plan = lines.line_paths(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_lines_are_split_without_a_pattern(spark):
    docs = spark.createDataFrame([(1, "a\tb\fc\vd \r e"), (2, "a b c d e"), (3, " a b c d f ")], "doc_id bigint, text string")
    paths = lines.line_paths(docs)
    ids = {r.doc_id: r.id for r in paths.collect()}
    assert ids[1] == ids[2] != ids[3]
    plan = paths._jdf.queryExecution().optimizedPlan().toString()
    assert "[\\x20" not in plan and plan.count(" , -1)") == 1


def test_only_hashes_are_dealt_out_by_path(spark, monkeypatch):
    stored = {}
    write = lines.run_table
    monkeypatch.setattr(lines, "run_table", lambda df, label: stored.setdefault(label, write(df, label)))
    text_by_id(spark, [(i, unique(i)) for i in range(3)])
    assert sorted(stored["met"].columns) == ["id", "path"]
    assert stored["repeated-lines"].columns == ["doc_id", "text_hash", "lines"]
