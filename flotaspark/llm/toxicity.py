"""Toxicity of texts by a weighted grammar of finite-state transducers.

Terms of abuse are found by an automaton. Each clause that holds one becomes a row of
tags, which the grammar rewrites: small transducers for targets, threats, negation and
reported speech, composed into one machine per direction of reading. What is left of a
term is the pattern that its path ends in, such as ``aimed`` or ``negated``. A text is
scored by the weights of these paths, not by isolated words.

Which terms are abuse in the languages at hand, and what each pattern weighs, is
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotaspark.llm.near_dup import shingle_set

# At most so many labelled texts are used for learning: the first by a hash of their ids.
TRAINING_ROWS = 10_000
# Of these, the share whose texts teach terms; the others teach the patterns' weights.
TERM_SHARE = 0.7
# This share of a term's texts must be toxic, in so many texts that chance alone is
# expected to make fewer than this number of words terms.
TERM_PRECISION = 0.85
FALSE_TERMS = 0.2
# Lengths of word stems, and how many words of toxic texts must share one.
STEMS = (4, 5, 6)
STEM_WORDS = 3

# Words with a fixed part in the grammar, in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "shoot", "stab", "töten", "umbringen", "tuer", "frapper",
           "matar", "golpear"}
TARGETS = {"you", "your", "you're", "he", "she", "they", "him", "her", "them", "people", "du",
           "dich", "dir", "ihr", "sie", "euch", "tu", "toi", "te", "vous", "ils", "usted", "ti",
           "ellos", "vosotros"}
NEGATIONS = {"not", "never", "no", "isn't", "aren't", "don't", "nicht", "kein", "keine", "nie",
             "pas", "jamais", "aucun", "nunca", "jamás", "ningún"}
REPORTS = {"said", "says", "wrote", "called", "quote", "quoted", "sagte", "sagt", "schrieb", "dit",
           "écrit", "appelé", "dijo", "dice", "escribió", "llamó"}

_WORD = re.compile(r"\w+(?:'\w+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
PATTERNS = ["insult", "aimed", "threat", "negated", "reported"]
# What words are read as; terms and violent verbs are found by the automaton, others are "word".
WORD_TAGS = (dict.fromkeys(REPORTS, "report") | dict.fromkeys(NEGATIONS, "negation")
             | dict.fromkeys(TARGETS, "target"))
TAGS = ["word", "term", "verb", "target", "negation", "report", *PATTERNS]

# A transducer: what follows from a state and the tag read, as the next state and the tag written.
Transducer = dict[tuple, tuple]


def after(trigger: str, reach: int, changes: dict[str, str], otherwise: dict[str, str] | None = None,
          nearer: dict[str, int] | None = None, lasting: bool = False) -> Transducer:
    """Rewrites tags by ``changes`` up to ``reach`` tags after a trigger, and by ``otherwise``
    elsewhere.

    ``nearer`` has the reach of single tags where it is shorter. A ``lasting`` trigger holds
    to the end of the clause. States count the tags for which the trigger still holds.
    """
    table = {}
    for left in range(reach + 1):
        for tag in TAGS:
            held = left > reach - (nearer or {}).get(tag, reach)
            written = (changes if held else otherwise or {}).get(tag, tag)
            table[left, tag] = (reach if tag == trigger else left if lasting else max(0, left - 1),
                                written)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads what ``first`` reads and writes what ``second`` makes of it."""
    table, todo = {}, [(0, 0)]
    # Pairs of states are numbered as they are reached.
    number = {(0, 0): 0}
    while todo:
        a, b = state = todo.pop()
        for tag in TAGS:
            next_a, between = first[a, tag]
            next_b, written = second[b, between]
            reached = next_a, next_b
            if reached not in number:
                todo.append(reached)
                number[reached] = len(number)
            table[number[state], tag] = number[reached], written
    return table


def rewrite(machine: Transducer, tags: list[str]) -> list[str]:
    state, out = 0, []
    for tag in tags:
        state, written = machine[state, tag]
        out.append(written)
    return out


# Read from a clause's end: an insult is aimed at a person up to four words behind it, and a
# violent verb threatens only a person up to three words behind it.
BACKWARD = after("target", 4, {"term": "aimed", "verb": "threat"}, {"term": "insult", "verb": "word"},
                 nearer={"verb": 3})
# Then read from its start: a person up to four words before an insult is aimed at too, a negation
# up to three words before turns a pattern around, and after a verb of saying it is someone else's.
FORWARD = compose(compose(
    after("target", 4, {"insult": "aimed"}),
    after("negation", 3, dict.fromkeys(["insult", "aimed", "threat"], "negated"))),
    after("report", 1, dict.fromkeys(PATTERNS, "reported"), lasting=True))


@dataclass
class Model:
    """Terms with their weights, and the weights of the patterns (the last is the bias)."""
    terms: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [1.0, 1.5, 1.5, 0.2, 0.2, -2.0])

    def automaton(self):
        import ahocorasick
        machine = ahocorasick.Automaton()
        for word in THREATS:
            machine.add_word(word, (len(word), 1.0, True))
        for stem, weight in self.stems.items():
            machine.add_word(stem, (len(stem), weight, False))
        for word, weight in self.terms.items():
            machine.add_word(word, (len(word), weight, True))
        machine.make_automaton()
        return machine


def clauses(text: str, machine) -> Iterator[tuple[list[str], list[float]]]:
    """The tags of each clause that holds a term or a violent verb, and what each weighs."""
    found: dict[int, float] = {}
    for last, (length, weight, whole) in machine.iter(text):
        start, end = last - length + 1, last + 1
        if not (start and text[start - 1].isalnum() or whole and end < len(text) and text[end].isalnum()):
            found.setdefault(start, weight)
    at, stop = 0, -1
    tags: list[str] = []
    weights: list[float] = []

    def read(end: int) -> None:
        """Add the words from ``at`` to ``end``, which weigh nothing."""
        words = _WORD.findall(text, at, end)
        tags.extend(WORD_TAGS.get(w, "word") for w in words)
        weights.extend([0.0] * len(words))

    for start in sorted(found):
        if start < at:
            continue  # inside the term before it
        if start >= stop:
            if tags:
                read(stop)
                yield tags, weights
            at = max(at, stop, *(text.rfind(c, max(at, stop), start) + 1 for c in ".!?;:\n"))
            end = _CLAUSE_END.search(text, start)
            stop, tags, weights = end.start() if end else len(text), [], []
        read(start)
        word = _WORD.match(text, start)
        at = word.end() if word else start + 1
        tags.append("verb" if text[start:at] in THREATS else "term")
        weights.append(found[start])
    if tags:
        read(stop)
        yield tags, weights


def pattern_weights(text: str | None, machine) -> np.ndarray:
    """Per pattern, the summed weights of the paths that end in it, damped by a logarithm."""
    found = dict.fromkeys(TAGS, 0.0)
    for tags, weights in clauses((text or "").lower(), machine):
        for tag, weight in zip(rewrite(FORWARD, rewrite(BACKWARD, tags[::-1])[::-1]), weights):
            found[tag] += weight
    return np.log1p([found[p] for p in PATTERNS])


def learn_terms(texts: list[str], toxic: np.ndarray) -> tuple[dict, dict]:
    """Words, and stems that many toxic words share, which clean texts lack.

    Texts whose shingles have the same smallest hash are mostly copies and count
    once, or a copied toxic text would make all its words terms.
    """
    counts = {0: Counter(), 1: Counter()}
    copies = set()
    for text, label in zip(texts, toxic):
        words = _WORD.findall(text.lower())
        shingles = shingle_set(text, 3)
        if not len(shingles) or shingles[0] in copies:
            continue
        copies.add(shingles[0])
        own = {w for w in words if len(w) >= 3}
        counts[int(label)].update(own)
        counts[int(label)].update({w[:n] + "*" for w in own for n in STEMS if len(w) > n})
    family = Counter(w[:n] + "*" for w in counts[1] if not w.endswith("*")
                     for n in STEMS if len(w) > n)
    terms: dict[str, float] = {}
    stems: dict[str, float] = {}
    base = float(np.mean(toxic))
    evidence = math.log(max(1, len(counts[1])) / FALSE_TERMS)
    for term, n in counts[1].items():
        if term.endswith("*") and family[term] < STEM_WORDS:
            continue
        clean = counts[0][term]
        share = n / (n + clean)
        surprise = n * math.log(share / base) + (
            clean * math.log((1 - share) / (1 - base)) if clean else 0.0)
        if share >= TERM_PRECISION and surprise >= evidence:
            kept = stems if term.endswith("*") else terms
            kept[term.rstrip("*")] = min(4.0, math.log((n + 0.5) / (clean + 0.5)))
    return terms, stems


def learn_weights(rows: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)),
                               x.T @ (toxic - p) - 0.5 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def learn(sample: pd.DataFrame) -> Model:
    """Fit a model to rows of (text, toxic); a sample without both labels gives the defaults."""
    texts = sample["text"].fillna("").tolist()
    toxic = sample["toxic"].to_numpy(dtype=float)
    if len(np.unique(toxic)) < 2:
        return Model()
    cut = int(len(texts) * TERM_SHARE)
    terms, stems = learn_terms(texts[:cut], toxic[:cut])
    model = Model(terms, stems)
    rest = slice(cut, None) if len(np.unique(toxic[cut:])) == 2 else slice(None)
    machine = model.automaton()
    model.weights = learn_weights(np.array([pattern_weights(t, machine) for t in texts[rest]]),
                                  toxic[rest])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                 label_col: str, rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most ``rows`` labelled texts, which come to the driver.

    Null labels and ids are left out. The sample does not depend on how the
    tables are stored.
    """
    order = F.xxhash64("key")
    chosen = (labels.select(F.col(id_col).alias("key"), F.col(label_col).alias("toxic"))
              .where("key IS NOT NULL AND toxic IS NOT NULL").distinct()
              .orderBy(order, "toxic").limit(rows))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    # At most ``rows`` pairs of an id and a label.
    sample = texts.join(F.broadcast(chosen), "key").toPandas()
    sample = sample.sort_values(["key", "toxic", "text"])
    return learn(sample.sample(frac=1.0, random_state=7))


def toxicity_score(model: Model, text_col: str) -> Column:
    """The score of a text, from 0 to 1, as a column.

    Null and empty texts have the score of a text without any pattern.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = model.automaton()
        weights = np.array(model.weights)
        for texts in batches:
            rows = np.array([pattern_weights(t, machine) for t in texts]).reshape(-1, len(PATTERNS))
            z = rows @ weights[:-1] + weights[-1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(F.col(text_col))


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of learning: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fifth."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out("doc_id"))
    model = fit_toxicity(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", toxicity_score(model, "text").alias("score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
