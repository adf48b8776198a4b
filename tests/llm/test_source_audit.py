"""The source audit against plain loops over a few documents."""

import re
from collections import Counter, defaultdict

from logsentry.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows, least_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for of, s in uses if of == lang]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: share(uses[lang, s]) for s in sources}
        q = share(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            more = [(q[t] - p[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


# Made-up texts, odd ones included.
ROWS = ([("en", f"s{i % 3}", f"the Cat{'s' * (i % 2)} sat-on THE mat {i} é x {'zebra ' * (i % 3)}") for i in range(12)]
        + [("en", "s1", None), ("en", None, ""), (None, "s1", "lone word"), (None, "s2", None), ("de", "only", "über Über ß"),
           ("de", "only", "über Über ß"), ("fr", "long", "mot " * 100_000), ("fr", "short", "mot"), ("fr", "none", "1 2 3")])


def test_audit_equals_plain_loops(spark):
    docs = spark.createDataFrame([(*row, 1, "extra") for row in ROWS], "lang string, source string, text string, n int, term string")
    got = [tuple(row) for row in source_divergence(docs.repartition(3), least_docs=2, top_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(ROWS, 2, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
