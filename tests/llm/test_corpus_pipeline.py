import random
from itertools import product

import pytest

import corpus_pipeline
from fitwright.llm.piece_model import PieceModel
from fitwright.llm.pieces import decode_pieces
from fitwright.sources.tables import small_table
from tests.helpers import rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "id",
    "row",
    "rest",
    "n_words",
    "kept_text",
    "size",
    "copies",
    "n_pieces",
)
SYLLABLES = {
    "aa": ["ka", "to", "mi", "nu", "pe", "ki"],
    "bb": ["sch", "ür", "lz", "ach", "ös", "rl"],
}


def generate_text(rng, language, num_words):
    """Generate random text in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=4)) for _ in range(num_words)
    )


def run(spark, base_dir, records):
    rows_with_sizes = [
        (*record, record[1] and len(record[1]) or None) for record in records
    ]
    docs = small_table(spark, rows_with_sizes, SCHEMA).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    docs.write.parquet(str(base_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(base_dir), str(base_dir / "stages"))
    return docs, [
        spark.read.parquet(str(base_dir / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage_and_preserves_clean_rows(spark, tmp_path):
    rng = random.Random(16)
    clean = [
        (n, generate_text(rng, language, 200), language, "abc"[n % 3])
        for n, language in enumerate(["aa", "bb"] * 15)
    ]
    clean += [
        (30, generate_text(rng, "aa", 20_000), None, None),
        (None, generate_text(rng, "bb", 200), "bb", "a"),
    ]
    unique_text = generate_text(rng, "aa", 100) + " "
    passage = " ".join(clean[2][1].split()[20:80])
    no_language = [
        (40, None, "aa", "a"),
        (41, "", None, None),
        (42, "12 ### 3.4", "bb", "b"),
    ]
    duplicates = [
        clean[0],
        (50, clean[0][1].upper(), "aa", "b"),
        (51, clean[1][1] + " schach", "bb", "c"),
    ]
    overlapping = [(60, unique_text + passage, "aa", "a"), (61, passage, "aa", "a")]
    docs, (filtered, deduped, trimmed, mixed, encoded) = run(
        spark, tmp_path, clean + no_language + duplicates + overlapping
    )

    assert (
        filtered.dtypes
        == deduped.dtypes
        == trimmed.dtypes
        == mixed.dtypes
        == docs.dtypes
    )
    assert rows(filtered) == [row for row in rows(docs) if row[0] not in (40, 41, 42)]
    assert rows(deduped) == [
        row for row in rows(filtered.distinct()) if row[0] not in (50, 51)
    ]
    assert rows(trimmed) == [
        *rows(deduped)[:-2],
        (
            60,
            unique_text,
            "aa",
            "a",
            len(unique_text),
            *["mine"] * len(CONFLICTING_COLUMNS),
        ),
    ]
    assert set(rows(mixed)) <= set(rows(trimmed)) and mixed.count() > trimmed.count()
    assert max(row["count"] for row in mixed.groupBy("doc_id").count().collect()) == 2
    decoded = decode_pieces(
        encoded.where("restored AND n_pieces = size(piece_ids)"), PieceModel.load()
    )
    assert rows(decoded.select("doc_id", "decoded")) == rows(
        mixed.select("doc_id", "text")
    )


@pytest.mark.parametrize("shared", [0.5, 0.8])
def test_language_filter_keeps_clean_documents_in_related_languages(spark, shared):
    # Two synthetic languages with the same syllables and 2,000 words each.
    rng = random.Random(17)
    syllables = [consonant + vowel for consonant in "klmnprst" for vowel in "aeiou"]
    word_pool = rng.sample(
        list(map("".join, product(syllables, repeat=3))), round(2000 * (2 - shared))
    )
    vocabularies = {"north": word_pool[:2000], "south": word_pool[-2000:]}
    clean = [
        (n, " ".join(rng.choices(vocabularies[lang], k=2000)), lang)
        for n, lang in enumerate(list(vocabularies) * 100)
    ]
    docs = small_table(
        spark,
        [*clean, (200, "12 ### 3.4", "north")],
        "doc_id bigint, text string, lang string",
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "")
        .select("doc_id")
        .collect()
    }
    assert len(retained_ids) >= 198 and 200 not in retained_ids


def test_missing_tokenizer_fails_before_first_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_pipeline_handles_empty_input(spark, tmp_path):
    _, stage_outputs = run(spark, tmp_path, [])
    assert [df.count() for df in stage_outputs] == [0] * 5


def test_downstream_stages_preserve_rows_with_null_or_empty_text(spark):
    docs = small_table(
        spark,
        [
            (1, None, None, None, None),
            (2, "", "aa", None, 0),
            (3, "a b", None, None, 9),
        ],
        SCHEMA,
    )
    deduplicate, trim_passages, mix, encode = (
        stage for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert (
        rows(deduplicate(spark, docs, ""))
        == rows(trim_passages(spark, docs, ""))
        == rows(docs)
    )
    assert set(rows(mix(spark, docs, ""))) == set(rows(docs))
    assert [row[-2:] for row in rows(encode(spark, docs, ""))] == [
        (None, True),
        (0, True),
        (2, True),
    ]
