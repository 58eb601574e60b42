"""Fill-in-the-middle texts against a plain regular-expression version, and back to the exact text."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsentry.llm.fill_middle import PSM, SPM, fill_in_middle, mark_and_move, original, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def plainly(doc_id, text):
    units = UNIT.findall(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not units or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_all_texts_match_the_plain_version_and_come_back(spark):
    # Texts are made up for the test; some look like markers.
    texts = [None, "", " ", "a", "ab cd", "<P", "x<S", "<<P>", "1 < 2 <M> 3", "S>M>P>", "é ü 漢字 😀 word\n\tend", "<P><", "P>" * 40, "long text, " * 20_000]
    rows = [(i * len(texts) + j, t) for i in range(12) for j, t in enumerate(texts)] + [(None, "no id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("clash")).withColumn("n", F.lit("clash"))
    made = fill_in_middle(docs).withColumn("text", restored("output", "form")).collect()
    got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.text) for r in made)
    want = sorted((str(i), *plainly(i, t), t or "") for i, t in rows)
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text(alphabet="<>PSMab é", max_size=40).filter(lambda t: not re.search("<[PSM]>", t)), st.data())
def test_every_cut_can_be_undone(text, data):
    pieces = [text[: data.draw(st.integers(0, len(text)))]]
    cuts = sorted((len(pieces[0].encode()), len(text[: data.draw(st.integers(0, len(text)))].encode())))
    for form in (PSM, SPM):
        assert original(mark_and_move(text.encode(), *cuts, form), form) == text.encode()
