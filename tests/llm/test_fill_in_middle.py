"""Fill-in-the-middle examples against a plain version that joins strings."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import fill_in_middle as fim

TEXTS = [None, "", "word", "two words", "Über straße, naïve 文字 🙂!", "a<P>b", "x" * 50_000 + " é " * 20_000,
         "line\nbreak\tand 12.5%", "<", "S>", "aB9_zZ`{@["]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    sha = hashlib.sha256(text.encode()).hexdigest()
    if not text or re.search("<[PMS]>", text) or h[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, sha, sha
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(tokens), form, len(prefix), len(middle), hashlib.sha256(output.encode()).hexdigest(), sha


def test_every_document_equals_the_plain_version(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra", i) for i in range(60)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = fim.document_examples(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                             "restored_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted((expected(i, text) for i, text, *_ in rows),
                                                         key=lambda r: r[0])


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text"), (2**60 + 1, "more text")], "doc_id long, text string")
    out = fim.restored(fim.rearranged(docs)).collect()
    assert {(r["doc_id"], bytes(r["text"]).decode()) for r in out} == {(None, "some text"), (2**60 + 1, "more text")}
    assert fim.restored(fim.rearranged(docs.limit(0))).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab<PMS> é文\n", max_size=30), st.lists(st.integers(0, 2**32 - 1), min_size=4, max_size=4))
def test_restoring_inverts_arranging(text, numbers):
    raw = text.encode()
    n, form, parts, output = fim.arrange(raw, numbers, 100, 50)
    assert n == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text))
    assert fim.spell(fim.restore(fim.spell(output), form)) == raw
    assert fim.digest(output) == hashlib.sha256(fim.spell(output)).hexdigest()
