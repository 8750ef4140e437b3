from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from kerbflow.llm import language, queries
from tests.llm.corpus import sort_rows, frame, edge_case_rows, prose, write_corpus


def reference_profile(text: str, dimensions: int = 64) -> np.ndarray:
    normalized = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
    trigrams = {normalized[i : i + 3] for i in range(len(normalized) - 2)}

    def encode_letter(letter: str, position: int) -> np.ndarray:
        return np.roll(
            1
            - 2
            * np.unpackbits(
                language._rotated_letter_vectors(ord(letter), dimensions)[0]
            ).astype(int),
            8 * position,
        )

    return sum(
        np.prod(
            [
                encode_letter(letter, position)
                for position, letter in enumerate(trigram)
            ],
            axis=0,
        )
        for trigram in trigrams
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    text = f"Éa, éA! {prose(1, 400)}"
    assert len({text[i : i + 3] for i in range(8, len(text) - 3)}) > 255
    assert np.array_equal(language.profile(text, 64), reference_profile(text))


def test_predictions_match_reference_cosine_similarity(session):
    train_rows = [
        (doc_id, prose(doc_id, 6), "abc"[doc_id % 3], None, None)
        for doc_id in (*range(12), 0)
    ]
    reference_prototypes = {
        lang: sum(
            reference_profile(text)
            for _, text, label, *_ in train_rows
            if label == lang
        )
        for lang in "abc"
    }
    test_rows = [
        (doc_id, prose(doc_id, 9), None, None, None) for doc_id in range(8, 40)
    ]
    prototypes = language.train_prototypes(frame(session, train_rows), dimensions=64)
    for doc_id, predicted, score in language.identify_languages(
        frame(session, test_rows), prototypes
    ).collect():
        vector = reference_profile(prose(doc_id, 9))
        cosines = {
            lang: prototype
            @ vector
            / np.linalg.norm(prototype)
            / np.linalg.norm(vector)
            for lang, prototype in reference_prototypes.items()
        }
        assert predicted == max(cosines, key=cosines.get) and np.isclose(
            score, max(0, cosines[predicted])
        )


def test_held_out_accuracy_meets_threshold(session, sample_dir):
    docs_df = queries.read_table(session, str(sample_dir))
    held_out_df = (
        queries.language_predictions(session, str(sample_dir))
        .join(docs_df, "doc_id")
        .where("held_out")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_leak_and_texts_without_letters_are_undetermined(
    session, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    russian_rows = [
        (
            n,
            "это простой текст на русском языке",
            "leak" if is_held_out(n) else "ru",
            "a",
            1,
        )
        for n in range(30)
    ]
    rows = russian_rows + edge_case_rows() + [(40, "123 !? 😀", "none", "a", 1)]
    predictions = queries.language_predictions(
        session, write_corpus(session, tmp_path, rows)
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (row[0], None if row[0] is None else is_held_out(row[0])) for row in rows
    )
    assert {row.lang_pred for row in predictions if row.doc_id in range(30)} == {"ru"}
    assert {row[2:] for row in predictions if row.doc_id in (40, 900, 901, 902)} == {
        ("und", 0.0)
    }
    assert all(0 <= row.score <= 1 and row.lang_pred != "none" for row in predictions)


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(session):
    same_text_df = frame(
        session,
        [(1, "same words", "zz", None, None), (2, "same words", "aa", None, None)],
    )
    assert language.train_prototypes(same_text_df).nearest("same words")[0] == "aa"
    empty_prototypes = language.train_prototypes(frame(session, []))
    assert sort_rows(
        language.identify_languages(same_text_df, empty_prototypes).collect()
    ) == [(1, "und", 0.0), (2, "und", 0.0)]
    assert (
        language.identify_languages(frame(session, []), empty_prototypes).collect()
        == []
    )
