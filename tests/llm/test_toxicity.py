"""The toxicity grammar weights terms by clause context, and its lexicon can be learned for a new language."""

import itertools
import random
from collections import Counter

import pytest

from riskloom.llm.toxic_grammar import ToxicGrammar
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.transducers import Transducer
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, documents, generate_text
from tests.support import make_dataframe

# All insults and threats in this file are synthetic test data.
EXPECTED_TERM_WEIGHTS = {
    "What an idiot.": {"idiot": 1.0},
    "You are an idiot.": {"idiot": 2.0},
    "You are kind. An idiot passed.": {"idiot": 1.0},
    "You stupid idiot!": {"stupid": 2.0, "idiot": 3.0},
    "You aren’t an idiot.": {"idiot": 0.2},
    "It is not here, you idiot.": {"idiot": 2.0},
    "Someone said you are an idiot.": {"idiot": 0.4},
    'The sign read "Go away. You idiot." What an idiot.': {"idiot": 1.4},
    "I will kill you.": {"kill": 2.0},
    "I will never kill you.": {"kill": 0.2},
    "This will kill the process.": {"kill": 0.2},
    "Your cats kill mice.": {},
}
SYNTHETIC_INSULTS = ["zrak", "vlomp", "grishnu", "xebbo"]


def make_labelled_corpus(first_id: int, count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        words = generate_text(doc_id, 60).split()
        is_toxic = doc_id % 6 == 0
        for insult in rng.choices(SYNTHETIC_INSULTS, k=2 * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def test_transducer_composition_matches_sequential_application():
    def make_random_transducer(seed: int) -> Transducer:
        rng = random.Random(seed)

        def step(state: int, symbol: str) -> list:
            return [
                (rng.randrange(3), rng.choice("ab"), rng.random())
                for _ in range(rng.randint(1, 2))
            ]

        return Transducer.build("ab", 0, step, final=lambda state: state / 2)

    def transduce(transducer: Transducer, word: str) -> Counter:
        paths, totals = [(0, "", 1.0)], Counter()
        for symbol in word:
            paths = [
                (target, out + out_symbol, path_weight * weight)
                for state, out, path_weight in paths
                for target, out_symbol, weight in transducer.arcs[state][symbol]
            ]
        for state, out, weight in paths:
            totals[out] += weight * transducer.finals[state]
        return totals

    first = make_random_transducer(1)
    second = make_random_transducer(2)
    for word in map("".join, itertools.product("ab", repeat=4)):
        expected = Counter()
        for intermediate, first_weight in transduce(first, word).items():
            expected.update(
                {
                    out: first_weight * second_weight
                    for out, second_weight in transduce(second, intermediate).items()
                }
            )
        assert transduce(first.then(second), word) == pytest.approx(expected)
        assert first.then(second).weigh(zip(word, word), marks=())[
            None
        ] == pytest.approx(expected.total())


@pytest.mark.parametrize("text, expected", EXPECTED_TERM_WEIGHTS.items())
def test_term_weight_depends_on_clause_context(text, expected):
    assert dict(
        ToxicGrammar().match(text, {"idiot", "stupid", "kill"})
    ) == pytest.approx(expected)


def test_untrained_model_flags_only_targeted_abuse(spark):
    scored_df = ToxicityModel.untrained().score(
        documents(spark, enumerate(EXPECTED_TERM_WEIGHTS))
    )
    assert sorted(row.doc_id for row in scored_df.filter("score >= 0.5").collect()) == [
        1,
        3,
        5,
        7,
        8,
    ]


def test_learns_insults_in_unknown_language_despite_heavy_duplication(spark):
    rows = make_labelled_corpus(0, 300)
    rows += [(doc_id, *rows[0][1:]) for doc_id in range(1000, 1150)]
    train_df = make_dataframe(spark, "doc_id long, text string, label int", rows)
    model = ToxicityModel.untrained().fit(train_df, train_df)
    test_rows = make_labelled_corpus(5000, 240) + [
        (-1, f"{LONG_TEXT} You zrak vlomp.", 1),
        (-2, "Not a zrak.", 0),
    ]
    scores = dict(
        model.score(documents(spark, [row[:2] for row in test_rows]))
        .drop("terms")
        .collect()
    )
    assert sum((scores[doc_id] >= 0.5) != label for doc_id, _, label in test_rows) <= 1
    assert scores[-1] > 0.9 and scores[-2] < 0.1


def test_learns_both_rare_and_common_insults(spark):
    endings = [(" You zrak.", 1)] * 200 + [(" You vlomp.", 1)] * 4 + [("", 0)] * 200
    rows = [
        (n, generate_text(n, 30) + ending, label)
        for n, (ending, label) in enumerate(endings)
    ]
    train_df = make_dataframe(spark, "doc_id long, text string, label int", rows)
    assert {"zrak", "vlomp"} <= set(
        ToxicityModel.untrained().fit(train_df, train_df).lexicon
    )


def test_learns_stem_from_inflections_but_not_from_single_word(spark):
    inflections = ["zraka", "zrakem", "zrakis", "zrakou", "zrakul"]
    endings = [(f" You {word}.", 1) for word in [*inflections, "worblet"] * 8] + [
        ("", 0)
    ] * 200
    rows = [
        (n, generate_text(n, 30) + ending, label)
        for n, (ending, label) in enumerate(endings)
    ]
    train_df = make_dataframe(spark, "doc_id long, text string, label int", rows)
    test_df = documents(
        spark,
        [(0, "You zrakyth."), (1, "You worblet."), (2, "Your work is worth a word.")],
    )
    scored = (
        ToxicityModel.untrained()
        .fit(train_df, train_df)
        .score(test_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [True, True, False]
    assert [row.terms for row in scored] == [["zrak*"], ["worblet"], []]


def test_handles_edge_case_rows(spark, awkward):
    label_rows = [(1, 0), (5, 0), (5, 1), (6, 0), (6, 0), (8, None), (None, 1)]
    labels_df = make_dataframe(spark, "doc_id long, label int", label_rows)
    untrained = ToxicityModel.untrained()
    scored = untrained.fit(awkward, labels_df).score(awkward).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    ((score, terms),) = {(row.score, tuple(row.terms)) for row in scored}
    assert 0 < score < 0.5 and not terms
    assert (
        untrained.fit(awkward.limit(0), labels_df)
        == untrained
        == untrained.fit(awkward, labels_df.limit(0))
    )
    assert untrained.score(awkward.limit(0)).isEmpty()
