"""Document operators on small made-up rows: nulls, empty and long texts, copies, extra columns, empty tables."""

import os
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlens.llm import fingerprints, mixing, packing, pii, quality, simhash, toxicity

WORDS = "stone river light under seven maple cloud winter paper green table candle market silver garden window".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; the extra columns have names that the operators use themselves.
    texts = [prose(1, 80), prose(1, 80), prose(1, 80) + " end", prose(2, 60), None, "", " \n ", "one two", prose(3, 9000), "é😀 <|endoftext|> ok", prose(4, 300)]
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, position int, score string").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_simhash_groups_match_all_pairs(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            for j in rows:
                if (int(rows[i].fingerprint, 16) ^ int(rows[j].fingerprint, 16)).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: r.component_id for i, r in rows.items()} == group
    assert group[1] == 0 and rows[4].fingerprint == "0" * 16 and group[6] == 4
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, g in group.items() if i == g}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_bit_sliced_links_match_plain_distances():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 150, dtype=np.uint64)
    near = values ^ (np.uint64(1) << rng.integers(0, 63, 150).astype(np.uint64)) ^ np.uint64(0b110)
    values, run = np.concatenate([values, near, near ^ np.uint64(0xF0)]), np.tile(np.arange(150) // 10, 3)
    order = np.argsort(run, kind="stable")
    values, run = values[order], run[order]
    for radius in (0, 3, 4, 7):
        want = np.arange(len(values))
        for i in range(len(values)):
            for j in range(i):
                if run[i] == run[j] and int(values[i] ^ values[j]).bit_count() <= radius:
                    a, b = sorted((want[i], want[j]))
                    want[want == b] = a
        assert (simhash.links_in_runs(run, values, radius) == want).all()
        assert radius == 0 or (want != np.arange(len(values))).any()


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=512).collect()
    for doc_id, text in texts.items():
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(range(0, len(ids), 512)) and sum(r.length for r in mine) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_control_strings_are_tokenised_as_given():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), packing.WordTokens(path)
    # Made-up texts with the tokenizer's own control strings.
    for text in ("<|endoftext|>", "abc<|endoftext|>def. <|startoftext|>x", " <|endoftext|>  end"):
        assert b"".join(map(words.__getitem__, text.split(" "))) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_keeps_the_mixed_order(spark):
    # Texts of equal length, so that their order alone decides where they go.
    docs = spark.createDataFrame([(i, "stone river light", "ab"[i % 4 == 0]) for i in range(400)], "doc_id long, text string, source string")
    mixed = mixing.in_mixed_order(docs, place="place").cache()
    rows = packing.pack_documents(mixed, capacity=16, place="place").orderBy("sequence_id", "offset").collect()
    assert [r.doc_id for r in rows] == [r.doc_id for r in mixed.orderBy("place").collect()]
    assert "place" not in rows[0]


def test_packed_sequences_hold_pieces_from_the_same_part(spark):
    rng = np.random.default_rng(5)
    rows = [(i, 0, int(n), int(p)) for i, (n, p) in enumerate(zip(rng.choice([3, 5, 8, 13, 40], 20_000), rng.permutation(20_000), strict=True))]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long, place long"), 64, "place").toPandas()
    assert sorted(packed["doc_id"]) == list(range(20_000)) and packed.groupby("sequence_id")["length"].sum().max() <= 64
    places = packed.groupby("sequence_id")["place"]
    assert (places.max() - places.min()).quantile(0.95) < 2000
    first = packed[packed["offset"] == 0].sort_values("sequence_id")
    assert first["place"].is_monotonic_increasing and list(first["sequence_id"]) == list(range(len(first)))


def test_two_smaller_pieces_replace_one():
    # Greedy filling takes 6 and 3; 2 and 2 fill the gap of 4 wholly.
    first = packing.plan({6: 1, 3: 1, 2: 2}, 10)[0]
    assert first == (1, [(6, 1), (2, 2)])


def test_mixing_stays_within_a_block_of_the_target(spark):
    rows = [(i, "abc"[min(2, i % 5)]) for i in range(1000)]
    order = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 3, "b": 1, "c": 1}, block=4).toPandas()
    assert sorted(order["doc_id"]) == list(range(1000)) and order["position"].is_unique
    slots = order.drop_duplicates("slot").sort_values("slot")
    assert ((slots["slot"] >= slots["release"]) & (slots["slot"] < slots["deadline"])).all()
    counts = [7, 2, 1, 4]
    placed = np.array([s[0] for s in mixing.schedule(counts)])
    for i, c in enumerate(counts):
        assert (abs((placed == i).cumsum() - c / 14 * np.arange(1, 15)) < 1).all()


def flow(counts, weights):
    """Blocks of each source in the ideal order after each slot, source by source until all have run out."""
    done, out = [Fraction(0)] * len(counts), []
    for _ in range(sum(counts)):
        left = Fraction(1)
        while left:
            live = [i for i, c in enumerate(counts) if done[i] < c]
            total = sum(weights[i] for i in live)
            step = min(left, *((counts[i] - done[i]) * total / weights[i] for i in live))
            for i in live:
                done[i] += step * weights[i] / total
            left -= step
        out.append(list(done))
    return out


@pytest.mark.parametrize(("counts", "weights"), [
    ([1800, 600, 600], [3, 1, 1]), ([900] + [50] * 19, [19] + [1] * 19), ([40, 7, 300, 1, 90], [0.31, 0.2, 0.17, 0.02, 0.3]), ([1, 2] * 60, [1, 3] * 60),
])
def test_every_prefix_keeps_to_the_weights(counts, weights):
    weights = mixing.whole_weights(weights)
    placed = [0] * len(counts)
    for slot, ((i, k, release, deadline), ideal) in enumerate(zip(mixing.schedule(counts, weights), flow(counts, [Fraction(w) for w in weights]), strict=True)):
        assert k == placed[i] and release <= slot < deadline
        placed[i] += 1
        assert all(abs(p - u) < 1 for p, u in zip(placed, ideal, strict=True))
    assert placed == counts


def test_mixing_takes_any_number_of_sources(spark):
    rows = [(i, f"s{i % 1500}") for i in range(3000)]
    assert mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string")).select("position").distinct().count() == 3000


def test_mixing_keeps_documents_whole(docs):
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# Made-up addresses, numbers and names.
PERSONAL = [
    "a@b.c_d@e.f x.y@z", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 ++12 3456789 0",
    "😀 a@b.co 😀 +49 30 1234567\n", "", None, "a" * 3000 + "@" + "b." * 2000 + "c", "a@b.cc 1.1.1.1",
    "Dear Dr. Anna Smith, call phone 030 123 4567 or write joe [at] example [dot] com",
]


def test_personal_data_matches_plain_search(spark):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(s):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits(s)))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(s)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    df = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(df).select("doc_id", pii.span_text("base").alias("base"), pii.span_text("spans").alias("spans")).collect()}
    for i, text in enumerate(PERSONAL):
        assert found[i].base == ",".join(f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text or "") if ok(m[0]))
    assert found[9].spans.count(":") == 6 and found[9].base == ""
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert clean[6] is None and clean[4] == "😀 [EMAIL] 😀 [PHONE]\n" and clean[2] == "[CARD], 4111-1111-1111-1112"


def test_local_numbers_and_untitled_names_are_found(spark):
    # Made-up names and numbers.
    texts = {
        "call 030 123 4567.": "call [PHONE].", "call (212) 555-0199": "call [PHONE]", "call 01 23 45 67 89, please": "call [PHONE], please",
        "my name is Anna Smith.": "my name is [NAME].", "we met Peter Jones there": "we met [NAME] there",
        "a letter from New York": None, "Please write The Council": None, "version 030.123.4567.1": None, "Mark the place": None,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(df).collect()}
    assert list(clean.values()) == [want or text for text, want in texts.items()]


def test_fingerprint_likeness_is_the_shared_share(spark):
    def pieces(text):
        return {p.rstrip(" ") for p in re.findall(r"(?:\S+[^\S\n]*){1,16}", text or "")}

    pairs = [(prose(i, 40 * i), prose(i, 20 * i) + "\n" + prose(i + 50, 20 * i)) for i in range(1, 9)] + [("", None), ("a", ""), ("same", "same")]
    pairs.append(("\n".join(map(str, range(900))), "\n".join(map(str, range(3, 903)))))
    df = spark.createDataFrame([(i, a, b, a) for i, (a, b) in enumerate(pairs)], "doc_id long, text string, edited string, other string")
    for r in fingerprints.compare_versions(df).collect():
        a, b = map(pieces, pairs[r.doc_id])
        assert r.near_edited == pytest.approx(1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1) and r.near_other == 1
        assert (r.fingerprint == r.edited_fingerprint) == (a == b)


def test_fingerprints_give_the_differing_digests(spark):
    # A small edit, a large one, and one that needs many tables.
    lines = [([1, 2, 3], [1, 4, 3]), (range(40), range(20, 70)), (range(900), range(3, 903)), ([], [1]), ([5], [5])]
    df = spark.createDataFrame([(i, *("\n".join(map(str, v)) for v in (a, b, a))) for i, (a, b) in enumerate(lines)], "doc_id long, text string, edited string, other string")
    digest = {r.n: r.d for r in spark.range(1000).selectExpr("int(id) n", "xxhash64(string(id)) d").collect()}
    for r in fingerprints.compare_versions(df).collect():
        a, b = map(set, lines[r.doc_id])
        assert r.edited_added == sorted(digest[n] for n in b - a) and r.edited_removed == sorted(digest[n] for n in a - b)
        assert r.other_added == r.other_removed == []


def labelled(spark, bad):
    rows = []
    for i in range(400):
        text = ". ".join(prose(1000 + 7 * i + j, 12) for j in range(4))
        rows.append((i, bad(text, i) if i % 4 == 0 else text, "en", f"s{i % 5}"))
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "", "en", "s1")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(400)] + [(5000, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    # Made-up texts; the model is replaced by what it is fitted to and the process that fits it.
    docs = spark.createDataFrame([(i, "x" * i) for i in range(1, 30)] + [(3, "xxx")], "doc_id long, text string")
    labels = docs.distinct().selectExpr("doc_id", "int(doc_id % 2) as toxic")
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (texts, toxic, os.getpid()))
    texts, toxic, process = toxicity.train(docs, labels, longest=20)
    known = [r["doc_id"] for r in labels.where(~toxicity.held_out() & (F.col("doc_id") <= 20)).orderBy("doc_id").collect()]
    assert [len(t) for t in texts] == known and toxic == [i % 2 for i in known] and process != os.getpid()
    some = toxicity.train(docs, labels, longest=20, characters=60)[0]
    assert some and set(some) < set(texts) and sum(map(len, some)) <= 60


def test_toxicity_on_held_out_texts(spark):
    insults = ["blockhead", "nitwit", "dunderhead"]  # mild made-up examples
    docs, labels = labelled(spark, lambda t, i: t + f" You {insults[i % 3]} and {insults[(i + 1) % 3]}")
    rows = toxicity.score_documents(docs, labels).toPandas().set_index("doc_id")
    test = rows[rows["held_out"] & (rows.index < 400)]
    assert ((test["predicted"] == 1) == (test.index % 4 == 0)).mean() > 0.95
    assert rows.loc[[1000, 1001], "predicted"].sum() == 0
    known = docs.join(labels, "doc_id").select("text", "toxic").toPandas()
    model = toxicity.fit(list(known["text"]), list(known["toxic"]))
    hidden = model.scores([known["text"][1] + f" You {w} and dunderhead" for w in ("nitwit", "n i t w i t", "n.i.t.w.i.t", "block-head", "nitwxit")])
    assert (hidden > 0.5).all() and toxicity.score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda t, i: " ".join(w + "###" for w in t.split()[:9] * 5))
    rows = quality.score_quality(docs, labels).toPandas().set_index("doc_id")
    test = rows[rows["held_out"] & (rows.index < 400)]
    assert ((test["predicted"] == 0) == (test.index % 4 == 0)).mean() > 0.95 and len(rows) == 402

