"""Quality scoring against the same model in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from examlake.llm.quality import ORDER, good_documents, judged, trusted_ids

PAD = "\0" * (ORDER - 1)


def letters(seed: int, n: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice("abcde  ñ😀") for _ in range(n))


def halves(text: str) -> str:
    """Characters beyond 16 bits as two."""
    data = text.encode("utf-16-le")
    return "".join(chr(int.from_bytes(data[i : i + 2], "little")) for i in range(0, len(data), 2))


class Plain:
    """The model of some texts, with the discounts of another one if given."""

    def __init__(self, texts: list[str], whole: Plain | None = None):
        counts, self.cuts = Counter(), {}
        for t in texts:
            t = PAD + halves(t)
            counts.update(t[i - ORDER + 1 : i + 1] for i in range(ORDER - 1, len(t)))
        self.orders = []
        for k in range(ORDER, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2]) if n[1] + 2 * n[2] else None
            cuts = [0] + [min(max(i - (i + 1) * y * n[i + 1] / n[i] if n[i] and y is not None else 0.5, 0.1), i - 0.1) for i in (1, 2, 3)]
            self.cuts[k] = cuts = whole.cuts[k] if whole else cuts
            total, cut, kinds = Counter(), Counter(), Counter()
            for g, c in counts.items():
                total[g[:-1]] += c
                cut[g[:-1]] += cuts[min(c, 3)]
                kinds[g[:-1]] += 1
            self.orders.append((k, {g: (c - cuts[min(c, 3)]) / total[g[:-1]] for g, c in counts.items()}, {g: cut[g] / total[g] for g in total}, kinds))
            counts = Counter(g[1:] for g in counts)

    def surprise(self, text: str) -> float:
        out, text = 0, PAD + halves(text)
        for i in range(ORDER - 1, len(text)):
            p = None
            for k, known, rest, kinds in reversed(self.orders):
                g = text[i - k + 1 : i + 1]
                p = 1 / (kinds[""] + 1) if p is None else p
                p = known.get(g, 0) + rest.get(g[:-1], 1) * p
            out -= math.log(p)
        return out


def test_perplexities_match_plain_python(spark):
    rows = [(i, letters(i, 20 + i), "xy"[i % 2]) for i in range(40)] + [(50, "", "x"), (51, None, "x"), (52, "zzz", "x"), (53, "a", None), (54, "b", "other"), (0, letters(0, 20), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4).selectExpr("*", "1 as key", "'k' as _key", "2 as n")
    trusted = [i for i in range(30)]
    taught = defaultdict(list)
    for i, text, lang in rows:
        if i in trusted:
            taught[lang].append(text)
    # Far more trusted ids than documents: all that have one take part.
    more = spark.range(1_000, 1_600_000).selectExpr("id as doc_id")
    got = judged(docs, docs.where("doc_id < 30").select("doc_id").union(more), prior_chars=0).join(
        docs.selectExpr("doc_id", "xxhash64(doc_id, text) as key").distinct(), "key").collect()
    got = {r["doc_id"]: r["perplexity"] for r in got}
    want = {}
    for lang, texts in taught.items():
        model = Plain(texts)
        for i, t, k in rows:
            if k == lang and t:
                # All trusted texts teach the model, and each is judged by what the others taught.
                at = texts.index(t) if i in trusted else len(texts)
                judge = Plain(texts[:at] + texts[at + 1 :], model) if i in trusted else model
                want[i] = math.exp(judge.surprise(t) / len(halves(t)))
    assert got.keys() == want.keys() and all(math.isclose(got[i], want[i], rel_tol=1e-6) for i in want)
    labels = docs.where("doc_id < 30").selectExpr("doc_id", "1 as quality", "0 as toxic")
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} >= {50, 51, 53, 54}
    assert good_documents(docs.limit(0), labels).isEmpty()
    assert good_documents(docs, labels.limit(0)).count() == len(rows)
    assert trusted_ids(labels.limit(0)).isEmpty()


def test_every_trusted_document_sets_the_threshold(spark):
    docs = spark.createDataFrame([(i, letters(i, 50 + i), "x") for i in range(40)], "doc_id long, text string, lang string")
    found = judged(docs, docs.where("doc_id < 30").select("doc_id"), quantile=1.0).join(
        docs.selectExpr("doc_id", "xxhash64(doc_id, text) as key"), "key").collect()
    highest = max(r["perplexity"] for r in found if r["doc_id"] < 30)
    assert len(found) == 40 and {r["threshold"] for r in found} == {highest}
