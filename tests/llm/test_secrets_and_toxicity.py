"""Secret scan and toxicity scores. Texts and credentials are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from flotaspark.llm import secret_scan as S
from flotaspark.llm import toxicity as T


def found(text):
    return [(S.KINDS[k], text[a:b]) for a, k, b in S.secret_spans(text)]


@pytest.mark.parametrize("text, want", [
    (None, []), ("", []), ("password: short", []),
    ("my PassWord = 'abcdefgh' ok", [("assign", "PassWord = 'abcdefgh")]),
    ("api_key=ABCDEFGHIJ api key=ABCDEFGHIJ", [("assign", "api_key=ABCDEFGHIJ")]),
    ("toKen=abcdefghij", []),  # a Kelvin sign is no K
    ("AKIA" + "A1" * 6 + " AKIA" + "B" * 11, [("access", "AKIA" + "A1" * 6)]),
    ("0" * 31 + " " + "ab" * 16, [("hex", "ab" * 16)]),
    ("token=" + "0f" * 20, [("assign", "token=" + "0f" * 20), ("hex", "0f" * 20)]),
    ("see 3f2b8c1e-9d4a-4c6b-8e2f-1a5d7b9c0e3f or path/to/some/file-name-2024", []),
    ("Donaudampfschifffahrtsgesellschaft 1234567890123456789012345", []),
    ("é xK9f2Lq7Zt4Vb8Nw3Rm6Yc1 end", [("entropy", "xK9f2Lq7Zt4Vb8Nw3Rm6Yc1")]),
])
def test_known_cases(text, want):
    assert found(text) == want


def test_incremental_entropy_equals_entropy_of_each_window():
    rng = random.Random(4)
    for _ in range(50):
        run = "".join(rng.choice("abcdeFGH0123456789"[:rng.randint(4, 18)]) for _ in range(60)) + "Zz9a"
        if any(p.match(run) for p in S.ALLOWED):
            continue
        covered = set()
        for i in range(len(run) - S.WINDOW + 1):
            limit = next(x for _, p, x in S.CLASSES if p.fullmatch(run[i:i + S.WINDOW]))
            counts = Counter(run[i:i + S.WINDOW]).values()
            if -sum(c / S.WINDOW * math.log2(c / S.WINDOW) for c in counts) >= limit - 1e-9:
                covered |= set(range(i, i + S.WINDOW))
        assert {p for a, b in S.random_spans(run) for p in range(a, b)} == covered


@pytest.mark.parametrize("digits", ["0123456789abcdef", "0123456789ABCDEF"])
@pytest.mark.parametrize("before, after", [("", "."), ("session=", ""), ("id_", "-x"), ("...", "...")])
def test_punctuation_does_not_hide_hex_keys(digits, before, after):
    rng = random.Random(6)
    keys = ["".join(rng.choices(digits, k=28)) for _ in range(200)]
    whole = sum(any(a <= len(before) and b >= len(before) + 28
                    for a, _, b in S.secret_spans(before + k + after)) for k in keys)
    alone = sum((0, 3, 28) in S.secret_spans(k) for k in keys)
    assert whole >= alone >= 170


@pytest.mark.parametrize("text", [
    "see NR12345678901234567890.", "see 3f2b8c1e-9d4a-4c6b-8e2f-1a5d7b9c0e3f.",
    "//www.example.com/blog/2024/01/some-article-title-on-keys.html"])
def test_numbers_ids_and_paths_in_longer_runs_are_no_secrets(text):
    assert found(text) == []


def test_random_rest_after_a_known_pattern_is_redacted():
    key = "0f3a9c1e7b5d2846" * 2 + "xK9fLq7Zt4Vb8Nw3Rm6Yc1Gh"
    assert found(key) == [("hex", key[:32]), ("entropy", key)]
    assert S.redact(f"a {key} b") == "a [SECRET] b"
    assert [k for k, _ in found("token=" + key)] == ["assign", "hex"]  # fully covered


def test_redaction_keeps_rows_and_other_text(documents):
    texts = [(1, "a token=" + "0f" * 20 + " b"), (1, None), (None, ""), (2, "clean " * 20_000)]
    got = S.redact_secrets(documents(texts), "text").collect()
    assert [r.text for r in got] == ["a [SECRET] b", None, "", "clean " * 20_000]
    rows = S.find_secrets(documents(texts), "doc_id", "text").collect()
    assert [(r.doc_id, len(r.secrets)) for r in rows] == [(1, 2), (1, 0), (None, 0), (2, 0)]
    assert S.find_secrets(documents([]), "doc_id", "text").count() == 0


def tagged(text, terms=("idiot",)):
    found = T.pattern_weights(text, T.Model({t: 1.0 for t in terms}).automaton())
    return {p for p, x in zip(T.PATTERNS, found) if x > 0}


@pytest.mark.parametrize("text, want", [
    ("The idiot left.", {"insult"}), ("You are an idiot!", {"aimed"}),
    ("You are not an idiot.", {"negated"}), ("She said he is an idiot.", {"reported"}),
    ("I will kill you", {"threat"}), ("Kill the process. You wait.", set()),
    ("idiotic", set()), ("", set()), (None, set()), ("Not now. Idiot", {"insult"}),
    ("She said that " + "one word and " * 300 + "he is an idiot", {"reported"}),
    ("L'idiot! They will kill him, you idiot", {"insult", "threat", "aimed"}),
    ("The idiot and his dog saw you. Kill", {"insult"}),
])
def test_grammar(text, want):
    assert tagged(text) == want


def test_composed_transducers_equal_one_after_the_other():
    rng = random.Random(3)
    a, b = T.after("target", 2, {"term": "aimed"}), T.after("negation", 3, {"aimed": "negated"})
    for _ in range(200):
        tags = [rng.choice(T.TAGS) for _ in range(12)]
        assert T.rewrite(T.compose(a, b), tags) == T.rewrite(b, T.rewrite(a, tags))


def made_up_corpus(n):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(60)]
        if toxic := i % 8 == 0:
            text[rng.randrange(60)] = rng.choice(["grumbold", "grumbal", "grumbix", "snorf"])
        yield i, " ".join(text), int(toxic)


def test_learned_terms_hold_on_unseen_texts(spark):
    rows = list(made_up_corpus(1600))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = T.fit_toxicity(docs, docs.where("doc_id % 5 <> 0"), "doc_id", "text", "toxic")
    got = docs.where("doc_id % 5 = 0").select("toxic", T.toxicity_score(model, "text").alias("s")).collect()
    assert sum((r.s >= 0.5) == r.toxic for r in got) >= 0.97 * len(got)
    unseen = spark.createDataFrame([("a grumbert b",)], "text string")
    assert unseen.select(T.toxicity_score(model, "text")).first()[0] >= 0.5


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(1, None), (1, ""), (None, "x"), (2, "you idiot " * 20_000)])
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, toxic int")
    model = T.fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    scores = [r[0] for r in docs.select(T.toxicity_score(model, "text")).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.5 for s in scores[:3])
    assert docs.limit(0).select(T.toxicity_score(model, "text")).count() == 0
