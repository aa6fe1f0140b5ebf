"""Page rendering and toxicity grades; all texts are made up for the tests."""

import random
import time

import numpy as np

from barlake.llm import rendering as R
from barlake.llm import toxicity as T


def test_blocks_lists_tables_and_hidden_parts():
    page = """<!doctype html><head><title>Not shown</title><script>var x = "<p>no</p>";</script>
    <h1>A  title</h1><p>First <b>bold</b>
    line<br>second<p>Next &amp; last<div hidden>no</div><div style="DISPLAY : none"><p>no</div>
    <ul><li>one<li>two <ol start=3><li>deep</li><li>er</ol><li></ul>
    <table><caption>Cap</caption><tr><th>Name<th>N<tr><td>Ann<td>10<tr><td colspan=2>x</table><pre>a
      b</pre>tail"""
    assert R.render(page) == (
        "A title\n\nFirst bold line\nsecond\n\nNext & last\n\n- one\n- two\n  3. deep\n  4. er\n\nCap\nName  N\nAnn   10\nx\n\na\n      b\n\ntail"
    )


def test_tables_keep_rows_and_columns():
    page = "<table><tr><th rowspan=2>Ann<td>10<br>11<td>x<tr><td>12<td>y<tr><td>Bo<td>13<td>z</table>"
    assert R.render(page) == "Ann  10  x\n     11\n     12  y\nBo   13  z"
    page = "<table><thead><tr><td rowspan=0>a<td>b<tbody><tr><td>c<td>d</table>"
    assert R.render(page) == "a  b\nc  d"
    assert R.render("Note: <textarea>one &amp;\n  two</textarea> end") == "Note:\none &\n  two\nend"


def test_visibility():
    assert R.render("a<dialog>no</dialog><dialog open>b</dialog>") == "a\nb"
    page = "<details>no<summary>more</summary><summary>no</summary><p>no</details><details open><summary>c</summary>d</details>"
    assert R.render(page) == "more\nc\nd"
    page = "<div style='color:red; visibility:hidden'>no<p>no <b style='visibility: visible'>b <i>i</i></b> no</p></div>c"
    assert R.render(page) == "b i\n\nc"
    assert R.render("<div style='display:none'>no<p style='display:block;visibility:visible'>no</div>c") == "c"
    assert R.render("<p hidden style='display:block'>a<p style='display:none;display:inline'>b") == "a\n\nb"


def test_time_and_size_keep_in_step_with_the_page():
    pages = {
        "<div>": "<div>" * 40_000 + "x",
        "button": "<p><button>" + "<div>" * 40_000 + "x",
        "items": "<ul><li>x" * 20_000,
        "tables": "<table><tr><td>x" * 20_000,
        "typed": "<pre>x" * 20_000,
        "long cell": "<table><tr><td>" + "x" * 20_000 + "<td>y" + "<tr><td>x<td>y" * 2_000 + "</table>",
        "columns": "<table><tr>" + "<td rowspan=0>x" * 5_000 + "<tr><td>x" * 5_000 + "</table>",
        "lines": "<table><tr>" + "<td>x" * 5_000 + "<td>" + "x<br>" * 5_000 + "</table>",
    }
    for name, page in pages.items():
        start = time.process_time()
        text = R.render(page)
        assert time.process_time() - start < 5, name
        assert text.count("x") == page.count("x") and len(text) < 45 * len(page), name


def test_odd_markup():
    assert R.render(None) == R.render("") == R.render("<!-- only -->") == ""
    assert R.render("</div>a</p><td>b</td> c") == "a b c"
    assert R.render("<div>" * 20_000 + "deep") == "deep"
    assert R.render("<table><tr><td><p>a<p>b<td>c</table>") == "a  c\n\nb"
    assert R.render("a<script>never closed <p>") == "a"


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>x", "own"), (1, "<p>x", "own"), (None, None, None)], "page_id int, html string, Row string")
    rows = R.extract_text(pages).collect()
    assert sorted((r["text"], r["Row"] or "") for r in rows) == [("", ""), ("x", "own"), ("x", "own")]
    assert R.extract_text(pages.limit(0)).count() == 0


def test_severity_rises_with_grade(spark):
    rng = random.Random(6)
    plain, mild, strong = [f"w{i}" for i in range(300)], ["silly", "Dull"], ["vile", "vermin"]
    rows, grades = [], []
    for i in range(900):
        grade = rng.choice([0, 0, 0, 1, 2])
        words = rng.choices(plain, k=rng.randint(5, 200)) + [[], mild, mild + strong][grade]
        rng.shuffle(words)
        rows.append((i, ", ".join(words), 1))
        grades.append(grade)
    rows += [(None, None, 0), (5000, "", 0), (5001, "w1 " * 200_000 + "vile vermin silly dull", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Toxicity int")
    labels = spark.createDataFrame([(i, grades[i]) for i in range(0, 900, 2)], "doc_id long, grade int")
    out, name = T.grade_toxicity(docs, labels, label="grade", grades=True)
    got = {r["doc_id"]: r[name] for r in out.collect()}
    held = range(1, 900, 2)
    error = np.mean([abs(got[i]["severity"] - grades[i]) for i in held])
    assert error < 0.2 and all((got[i]["toxic"] >= 0.5) == (grades[i] > 0) for i in held)
    assert got[5001]["severity"] > 1.5 and got[None] == got[5000] and got[5000]["toxic"] < 0.5
    none, name = T.grade_toxicity(docs, labels.limit(0), label="grade")
    assert {r[name]["severity"] for r in none.collect()} == {0.0}
