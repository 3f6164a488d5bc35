"""Tests for toxicity scoring. The insults and their deliberately obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from adloom.llm import deobfuscation
from adloom.llm.queries import toxicity_scores
from adloom.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import (
    copy_tables,
    load_table,
    pairwise_auc,
    get_shared_data_dir,
    write_table,
)

INSULTS = ("idiot", "stupid", "loser", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "s.t.u.p.i.d": "stupid",
    "$tuuuup!d": "stupid",
    "l 0 s 3 r.": "loser.",
    "looooser!!": "loser!!",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
}
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    texts = [
        " ".join([generate_text(rng, 100), *rng.choices(INSULTS, k=2 * toxic)])
        for _, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (999, 1), labels[0]]
    return fit_toxicity(
        documents(spark, enumerate(texts), "toxic restored"),
        table(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_texts = ["the 1337 (of) 4.0, and 2 + 3", "", "é 广告 😀", "the### idiot$$$"]
    assert model.characters.restore(
        pa.array([*OBFUSCATED_INSULTS, *plain_texts])
    ).to_pylist() == [*OBFUSCATED_INSULTS.values(), *plain_texts]


def test_decoding_finds_minimum_cost_path(model):
    def compute_path_cost(arcs: tuple[tuple[int, int], ...]) -> int:
        state = 0
        total_cost = sum(arc_cost for _, arc_cost in arcs)
        for symbol in deobfuscation._to_symbol_ids(
            np.array([code_point for code_point, _ in arcs if code_point >= 0])
        ).tolist():
            total_cost += (
                int(model.characters.costs[state, symbol]) if state or symbol else 0
            )
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total_cost

    rng = random.Random(2)
    for word in ("t" + "".join(rng.choices("hee13$.-", k=5)) for _ in range(40)):
        candidates, arc_costs = deobfuscation._build_lattice(
            deobfuscation._terminated_code_points(pa.array([word]))
        )
        arcs_by_position = [
            [arc for arc in zip(*pair) if arc[1] >= 0]
            for pair in zip(candidates.tolist(), arc_costs.tolist())
        ]
        paths = [
            (
                compute_path_cost(arcs),
                "".join(
                    chr(code_point) for code_point, _ in arcs[:-1] if code_point >= 0
                ),
            )
            for arcs in product(*arcs_by_position)
        ]
        assert (
            min(paths)[0],
            model.characters.restore(pa.array([word]))[0].as_py(),
        ) in paths


def test_obfuscated_insults_score_high_and_edge_cases_score_low(spark, model):
    rng = random.Random(3)
    toxic_texts = [
        f"{generate_text(rng, 50)} {word} {generate_text(rng, 50)} {word}"
        for word in OBFUSCATED_INSULTS
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        "a1" * 50_000,
    ]
    scored_rows = with_toxicity(
        documents(spark, [(None, text) for text in toxic_texts + clean_texts], "score"),
        model,
    ).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_shared_data_dir("sf0.1")
    labels = load_table(data_dir, "labels").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    write_table(
        tmp_path,
        "labels",
        pa.table(labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic))),
    )
    scored_pdf = (
        toxicity_scores(spark, copy_tables(data_dir, tmp_path, "documents"))
        .toPandas()
        .merge(labels[held_out])
    )
    assert scored_pdf.held_out.all()
    assert (
        pairwise_auc(scored_pdf.toxic, scored_pdf.score) > 0.97
        and (scored_pdf.toxic == scored_pdf.predicted).mean() > 0.98
    )


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_model = fit_toxicity(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert with_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        with_toxicity(documents(spark, [(1, "idiot")]), empty_model).first().score < 0.5
    )
