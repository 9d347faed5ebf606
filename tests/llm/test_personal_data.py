import random
import re

from pyspark.sql import functions as F

from rivulet.llm import personal_data as personal_data_module
from rivulet.llm.personal_data import as_list, learn_labels, personal_data, redacted, seeds

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(out))


def test_plain_forms_match_a_direct_search(spark):
    """Made-up addresses and numbers, whole and broken, glued together at random."""
    rng = random.Random(2)
    parts = ["a@b.co", "x.y@é.de", "@", ".", "..", "_", "1.2.3.4", "256.1.1.1", "007.0.0.255", "4111 1111 1111 1111", "4111111111111111"]
    parts += ["+1 (988) 555-2485", "+49", " ", "-", "5", "12", "é", "🙂", "", "\n", "word", "(", ")", "+", "0000-0000-0000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [None, "", "7" * 30_000, "a" * 30_000, "1 " * 20_000, "a.b" * 9000 + "@c.d"]
    got = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", as_list(seeds(F.col("t"))).alias("s"))
    wrong = [(texts[r.k], r.s, brute(texts[r.k])) for r in got.collect() if (r.s or "") != brute(texts[r.k])]
    assert not wrong, wrong[:3]


def test_labels_lead_to_unknown_forms(spark):
    """Made-up contact lines: the plain forms teach the label, which then marks a local number."""
    texts = [f"Call me. Phone: +1 319 555 {1000 + k} thanks" for k in range(20)] + ["x phone: 319-555-7788 y", "Size: 319-555-7788", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [tuple(r) for r in learn_labels(docs).collect()] == [("phone", "phone")]
    spans = F.col("spans")
    got = [tuple(r) for r in personal_data(docs).select(as_list(spans), redacted(F.col("row.text"), spans)).collect()]
    assert got[0] == ("phone:16:31", "Call me. Phone: [PHONE] thanks")
    assert got[20:] == [("phone:9:21", "x phone: [PHONE] y"), ("", "Size: 319-555-7788"), ("", None)]


def test_rare_labels_count_in_a_large_corpus(spark, monkeypatch):
    """Made-up lines: eight phone numbers teach a label among 20,000 other labelled values."""
    texts = [f"Tel: +1 319 555 {1000 + k}" for k in range(8)] + ["tel: 319-555-7788", "tel: 319-555-7788", None]
    texts += [" ".join(f"ref: {10_000_000 + 100 * k + j}," for j in range(100)) for k in range(200)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, kinds int")
    for limit in (personal_data_module.BROADCAST_BYTES, 0):
        monkeypatch.setattr(personal_data_module, "BROADCAST_BYTES", limit)
        found = personal_data(docs).select("row.text", as_list(F.col("spans")).alias("s")).collect()
        assert len(found) == len(texts)
        assert [r.s for r in found if r.text == "tel: 319-555-7788"] == ["phone:5:17"] * 2
        assert not any(r.s for r in found if (r.text or "").startswith("ref"))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert learn_labels(empty).count() == 0 and personal_data(empty).count() == 0
