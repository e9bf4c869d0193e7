"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Four kinds (email, ip, card, phone) have exact patterns with checks.  Looser candidates (spelled-out
addresses, local phone numbers, names by a title, a given name or the words before them) are judged by labelers that vote from the
candidate's form, from word lists and from the words before it.  Expectation-maximisation estimates
how reliable each labeler is from how the votes of all candidates agree, and its beliefs train the
classifier that decides which candidates are personal data.

Everything that touches a text is a column expression.  Matches are marked inside the text, and the
text is cut at the marks, so each text is read once per pattern whatever its number of matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "name"]

# A run of characters that cannot start a match cannot start one further on either, so a match may
# only start where its run starts or where the last match ended: long words cost no more than short ones.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALID = {
    "email": "true",
    "ip": "forall(split({v}, '[.]'), x -> coalesce(try_cast(x as int) <= 255, false))",
    "card": """if(length(regexp_replace({v}, '[ -]', '')) between 13 and 19,
        aggregate(sequence(1, length(regexp_replace({v}, '[ -]', ''))), 0, (sum, i) -> sum + element_at(
            if(i % 2 = 1, array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)),
            1 + cast(substr(reverse(regexp_replace({v}, '[ -]', '')), i, 1) as int))) % 10 = 0, false)""",
    "phone": "length(regexp_replace({v}, '[^0-9]', '')) between 9 and 15",
}

GIVEN_NAMES = (
    "Ahmed Aisha Alan Albert Alexander Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David "
    "Elena Elizabeth Emma Eva Fatima Francois Frank George Hans Helen Ines Isabel James Jan Jean Joan John Jose Juan Julia "
    "Karen Karl Laura Linda Louis Lucia Luis Maria Marie Mark Martin Mary Michael Mohammed Nancy Nicole Olga Otto Patricia "
    "Paul Pedro Peter Petra Philippe Pierre Robert Rosa Sarah Sofia Stefan Susan Thomas Ursula William Wolfgang"
)
# Words after which a capitalised word may be a name.
NAME_CUES = "name is|name:|named|dear|signed|contact|kontakt|from|call|write|i am|i'm|regards,"
# Candidates that the exact patterns miss.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9][a-z0-9._-]{0,63}\s?[(\[]\s?at\s?[)\]]\s?[a-z0-9-]{1,63}(?:\s?[(\[]\s?dot\s?[)\]]\s?|\.)[a-z]{2,24}\b",
    "phone": r"(?<![0-9+.(-])(?<![0-9+]\x20)(?:\(?0[0-9]{1,4}\)?[\x20/.-][0-9]{3,4}[\x20.-]?[0-9]{3,5}"
    r"|0[1-9](?:[\x20.-][0-9]{2}){4}|(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)[\x20.-]?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4})(?![0-9]|[.-][0-9])",
    "name": r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra)\.? \p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+)?"
    rf"|(?:{'|'.join(GIVEN_NAMES.split())})(?:[ -]\p{{Lu}}\p{{Ll}}+){{1,2}}|(?<=\b(?i:{NAME_CUES}) )\p{{Lu}}\p{{Ll}}+(?:[ -]\p{{Lu}}\p{{Ll}}+){{0,2}})(?!\p{{L}})",
}
# Words that speak for personal data before a candidate, and words that speak against it.
CUES = "phone tel telephone telefon téléphone teléfono call fax mobile mail email e-mail contact kontakt write dear name from signed"
COUNTER_CUES = "isbn issn version order invoice serial model article part patent figure table page section"
# Words that seldom start a name.
OTHER_WORDS = (
    "New North South East West United San Los Street Road Avenue University College School Company Bank Council Park City County "
    "River Lake January February March July August September October November December Monday Tuesday Wednesday "
    "Thursday Friday Saturday Sunday The This That These It We You They He She If In On At Please Thank Sir Madam All Team Customer Reader"
)
# Labelers by candidate value {v} and the text before it {b}; each says yes, no, or nothing (null).
LABELERS = {
    "form": "if({v} rlike '[(\\\\[]\\\\s?at\\\\s?[)\\\\]]|[0-9]\\\\)?[ .-][0-9]{3}[ .-]?[0-9]{4}|([0-9]{2}[ .-]){4}|[a-z] [A-Z]' and not {v} rlike '^(?:" + "|".join(OTHER_WORDS.split()) + ")\\\\b', true, if({v} rlike '^\\\\p{Lu}', false, null))",
    "list": "if({v} rlike '\\\\b(?:" + "|".join(GIVEN_NAMES.split()) + ")\\\\b|(?i)(?:com|org|net|edu|de|fr|es|uk)$', true, null)",
    "digits": "if({v} rlike '[0-9]', length(regexp_replace({v}, '[^0-9]', '')) between 9 and 12, null)",
    "cue": "if(lower({b}) rlike '\\\\b(?:" + "|".join(CUES.split()) + ")\\\\b[^a-z0-9]*(?:[a-z]+[^a-z0-9]*)?$', true, null)",
    "other": "if({v} rlike '^(?:" + "|".join(OTHER_WORDS.split()) + ")\\\\b', false, null)",
    "counter": "if(lower({b}) rlike '\\\\b(?:" + "|".join(COUNTER_CUES.split()) + ")\\\\b[^a-z]*$', false, null)",
}
FEATURES = [*LABELERS, "starts_line"]
#: What a text must hold for a pattern to be tried; most texts are passed over at the cost of this test.
NEEDS = {"email": "contains(t, '@')", "ip": "digits", "card": "digits", "phone": "digits and contains(t, '+')"}
LOOSE_NEEDS = {"email": "contains(t, '(') or contains(t, '[')", "phone": "digits", "name": "true"}
#: Private-use characters that mark matches; in a text that has them they count as spaces.
OPEN, CLOSE = "\ue000", "\ue001"
#: Characters before a match that labelers may read.
BEFORE = 40
#: What expectation-maximisation adds to the counts, so that a few candidates can't overturn the labelers:
#: (right, wrong) answers of each labeler, and (personal, other) candidates.
PRIOR_ANSWERS, PRIOR_CANDIDATES = (8.0, 2.0), (5.0, 5.0)


def _over(sql: str, v: str, b: str) -> str:
    """A condition on a match {v} and the text before it {b}, applied to two SQL expressions."""
    return sql.replace("{v}", v).replace("{b}", b)


def _cut(pattern: str, needs: str) -> Column:
    """The text ``t`` cut before each match; a match ends at the CLOSE mark of its part.

    Null if the text can't hold a match.
    """
    return F.when(F.expr(needs), F.split(F.regexp_replace("t", pattern, f"{OPEN}$0{CLOSE}"), OPEN))


def _spans(parts: str, where: str) -> Column:
    """Matches as structs: s and e (code points, end exclusive), v (the match) and b (text before it)."""
    empty = "cast(array() as array<struct<s: int, e: int, v: string, b: string>>)"
    return F.expr(f"""
        if(size({parts}) > 1, filter(aggregate(slice({parts}, 2, size({parts})),
            named_struct('at', length({parts}[0]), 'b', right({parts}[0], {BEFORE}),
                'found', {empty}),
            (a, p) -> named_struct('at', a.at + length(p) - 1, 'b', right(p, {BEFORE}), 'found', array_append(a.found,
                named_struct('s', a.at, 'e', a.at + instr(p, '{CLOSE}') - 1, 'v', left(p, instr(p, '{CLOSE}') - 1), 'b', a.b))),
            a -> a.found), x -> {_over(where, "x.v", "x.b")}), {empty})""")


def _replaced(parts: str, where: str, by: str) -> Column:
    """The text put together again, with each match that passes ``where`` replaced."""
    v, b = f"left(q, instr(q, '{CLOSE}') - 1)", f"right({parts}[i - 1], {BEFORE})"
    return F.expr(f"""
        array_join(transform({parts}, (q, i) -> if(i = 0, q,
            concat(if({_over(where, v, b)}, '{by}', {v}), substr(q, instr(q, '{CLOSE}') + 1)))), '')""")


def _plain(text: str = "text") -> Column:
    """The text without null and without the marks."""
    whole = F.coalesce(text, F.lit(""))
    return F.when(whole.contains(OPEN) | whole.contains(CLOSE), F.translate(whole, OPEN + CLOSE, "  ")).otherwise(whole)


def _found(docs: DataFrame, loose: str) -> DataFrame:
    """Rows (doc_id, base, more): spans of the exact patterns by kind, and candidates that overlap none of them."""
    df = docs.select("doc_id", _plain().alias("t")).withColumn("digits", F.col("t").rlike("[0-9]"))
    for kind, pattern in BASE.items():
        df = df.withColumn("p", _cut(pattern, NEEDS[kind])).select(*df.columns, _spans("p", VALID[kind]).alias(kind))
    df = df.select("doc_id", "t", "digits", F.struct(*BASE).alias("base"))
    for kind, pattern in LOOSE.items():
        df = df.withColumn("p", _cut(pattern, LOOSE_NEEDS[kind])).select(*df.columns, _spans("p", loose.replace("{kind}", kind)).alias(kind))
    apart = " and ".join(f"not exists(base.{k}, y -> y.s < x.e and x.s < y.e)" for k in BASE)
    return df.select("doc_id", "base", F.struct(*[F.expr(f"filter({k}, x -> {apart})").alias(k) for k in LOOSE]).alias("more"))


def _features(v: str, b: str) -> dict[str, str]:
    return {k: _over(q, v, b) for k, q in LABELERS.items()} | {"starts_line": f"{b} = '' or {b} rlike '\\\\n *$'"}


def estimate(votes: list[tuple[str, tuple[bool | None, ...], int]], rounds: int = 50) -> list[float]:
    """How likely each group of candidates is personal data, by expectation-maximisation.

    ``votes`` has (kind, answers of the labelers, number of candidates).  A labeler has one
    reliability, the share of its answers that are right; kinds have their own share of personal data.
    """
    belief = [0.5 + 0.4 * (sum(v is True for v in a) - sum(v is False for v in a)) / (1 + len(a)) for _, a, _ in votes]
    for _ in range(rounds):
        right = [PRIOR_ANSWERS[0]] * len(LABELERS)
        given = [sum(PRIOR_ANSWERS)] * len(LABELERS)
        share = {k: list(PRIOR_CANDIDATES) for k in LOOSE}
        for (kind, answers, n), q in zip(votes, belief, strict=True):
            share[kind][0] += n * q
            share[kind][1] += n * (1 - q)
            for j, answer in enumerate(answers):
                if answer is not None:
                    right[j] += n * (q if answer else 1 - q)
                    given[j] += n
        belief = []
        for kind, answers, _ in votes:
            odds = math.log(share[kind][0] / share[kind][1])
            for j, answer in enumerate(answers):
                if answer is not None:
                    odds += (1 if answer else -1) * math.log(right[j] / (given[j] - right[j]))
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train(docs: DataFrame) -> str:
    """Fit the span classifier to all candidates of the documents; returns it as an SQL condition on {v}, {b} and {kind}.

    Only the counts of equal answers reach the driver: at most three answers for each labeler and kind.
    """
    features = _features("c.v", "c.b")
    # The outer form keeps Spark from adding a filter that would run every pattern a second time.
    each = F.explode_outer(F.concat(*[F.expr(f"transform(more.{k}, x -> named_struct('kind', '{k}', 'v', x.v, 'b', x.b))") for k in LOOSE]))
    groups = (
        _found(docs, "true").select(each.alias("c")).where("c is not null")
        .select("c.kind", *[F.expr(q).alias(k) for k, q in features.items()])
        .groupBy("kind", *features).agg(F.count("*").alias("n")).collect()
    )
    belief = estimate([(g["kind"], tuple(g[k] for k in LABELERS), g["n"]) for g in groups])
    # Naive Bayes with the beliefs as soft labels: a weight for each answer of each feature.
    prior = {k: list(PRIOR_CANDIDATES) for k in LOOSE}
    seen = {}
    for name in features:
        for answer in (True, False):
            helps = name != "starts_line"
            seen[name, answer] = [4.0, 1.0] if answer and helps else [1.0, 4.0] if helps else [1.0, 1.0]
    for g, q in zip(groups, belief, strict=True):
        prior[g["kind"]][0] += g["n"] * q
        prior[g["kind"]][1] += g["n"] * (1 - q)
        for name in features:
            if g[name] is not None:
                seen[name, g[name]][0] += g["n"] * q
                seen[name, g[name]][1] += g["n"] * (1 - q)
    yes, no = (sum(p[i] for p in prior.values()) for i in (0, 1))
    weight = {k: math.log(a / yes) - math.log(b / no) for k, (a, b) in seen.items()}
    terms = [f"(case {q} when true then {weight[k, True]:.6f} when false then {weight[k, False]:.6f} else 0 end)" for k, q in _features("{v}", "{b}").items()]
    start = " ".join(f"when '{k}' then {math.log(a / b):.6f}" for k, (a, b) in prior.items())
    return f"(case '{{kind}}' {start} end + {' + '.join(terms)}) > 0"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text, as spans in code points with an exclusive end.

    Returns doc_id, n_email, n_ip, n_card and n_phone (exact patterns), base (their spans) and spans
    (these and what the classifier adds).  Spans are arrays of (kind, start, end), by kind and then
    start.  Null and empty texts have none; repeated rows are returned as given; an empty table gives
    an empty result; other columns are ignored.
    """
    found = _found(docs, train(docs))
    base = F.concat(*[_named("base", k) for k in BASE])
    every = F.concat(*[
        F.array_sort(F.concat(*[_named(of, k) for of, kinds in (("base", BASE), ("more", LOOSE)) if k in kinds])) for k in KINDS
    ])
    return found.select("doc_id", *[F.size(f"base.{k}").cast("long").alias(f"n_{k}") for k in BASE], base.alias("base"), every.alias("spans"))


def _named(of: str, kind: str) -> Column:
    return F.expr(f"transform({of}.{kind}, x -> named_struct('kind', '{kind}', 'start', x.s, 'end', x.e))")


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Null texts stay null.  Other columns are kept as they are.
    """
    personal = train(docs)
    judged = {k: personal.replace("{kind}", k) for k in LOOSE}
    # The input is carried as one struct, so no column of it can clash with those made here.
    df = docs.select(F.struct(*docs.columns).alias("doc"), _plain().alias("t")).withColumn("digits", F.col("t").rlike("[0-9]"))
    for patterns, needs, test in ((BASE, NEEDS, VALID), (LOOSE, LOOSE_NEEDS, judged)):
        for kind, pattern in patterns.items():
            whole = F.when(F.size("p") > 1, _replaced("p", test[kind], f"[{kind.upper()}]")).otherwise(F.col("t"))
            df = df.withColumn("p", _cut(pattern, needs[kind])).select("doc", "digits", whole.alias("t"))
    return df.select(*[
        (F.when(F.col("doc.text").isNotNull(), F.col("t")) if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns
    ])
