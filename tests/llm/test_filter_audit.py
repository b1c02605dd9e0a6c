"""The filter audit against a plain version that applies each order document by document."""

import random
import re
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import filter_audit
from ledgerlake.llm.filter_audit import Node, insert


def made_up_rows():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "short text", " ".join(words[:120]), " ".join(words[:120]) + " $", "SHOUTING " * 30,
             " ".join(words[:60] * 2), " ".join(words).upper(), "x" * 100_000, "Stra\u00dfe " * 200]
    texts += [" ".join(rng.choices(words, k=rng.choice([90, 130]))) for _ in range(15)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(300)]
    return rows + [(None, "short text", "en"), (None, "short text", "en"), (5, "short text", "en"), (5, "", "de")]


def fails(rows):
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  "D": re.search(r"[#$%&*|]", text) is not None, "E": i is not None and i > least[text]}
        yield i, lang or "", {name for name, bad in failed.items() if bad}


def plain_audit(rows, labels):
    judged = list(fails(rows))
    out, total = {}, {}
    for part in {p for _, p, _ in judged}:
        docs = [(failed, labels.get(i, (0, 0))) for i, p, failed in judged if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                out[part, order, step] = [len(left), len(gone), sum(name in f for f, _ in docs) - len(gone),
                                          sum(f == {name} for f, _ in docs), sum(x[0] == 1 for _, x in gone),
                                          sum(x[1] == 1 for _, x in gone)]
                total[part, name] = total.get((part, name), 0) + len(gone)
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_the_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 2_000)  # many ranges, and prefixes that grow
    rows, labels = made_up_rows(), {i: (i % 2, i % 3 % 2) for i in range(0, 300, 2)}
    (spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, lang string, mask string")
          .repartition(7).write.parquet(str(tmp_path / "documents.parquet")))
    marked = [(i, *x) for i, x in labels.items()]
    spark.createDataFrame(marked + marked[:5] + [(1, None, None)], "doc_id long, quality int, toxic int") \
         .write.parquet(str(tmp_path / "labels.parquet"))
    found = filter_audit.filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(rows, labels)


def test_an_empty_table_has_no_parts(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.filter_interactions(spark, str(tmp_path)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab", max_size=40), st.integers(0, 9)), max_size=30))
def test_a_trie_keeps_the_smallest_id_of_each_text(rows):
    root = Node(b"")
    ends = [(insert(root, text.encode(), i), text) for text, i in rows]
    for end, text in ends:
        assert end.least == min(i for other, i in rows if other == text)
