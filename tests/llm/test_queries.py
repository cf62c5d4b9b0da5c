"""Test the queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    collect_records,
    words_in,
)
from tests.test_scale import get_query_plan
from tillwatch.llm import queries, queries_sql, simhash


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def column(folder: str, table_name: str, column_name: str) -> dict:
    return {
        row["doc_id"]: row[column_name]
        for row in collect_records(pq.read_table(f"{folder}/{table_name}.parquet"))
    }


def assert_no_python_udfs(df):
    assert not any(
        keyword in get_query_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
    return df


def test_packing_has_minimal_padding(spark, folder):
    pieces = collect_records(queries.packed_pieces(spark, folder))
    min_sequences = math.ceil(
        sum(piece["length"] for piece in pieces) / queries.SEQUENCE_TOKENS
    )
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.005 * min_sequences


def test_fingerprints_are_16_hex_digits_and_duplicates_share_component(spark, folder):
    texts = column(folder, "documents", "text")
    component_by_text = {}
    for row in collect_records(queries.simhash_groups(spark, folder)):
        text = texts.pop(row["doc_id"])
        assert (
            row["fingerprint"] == f"{simhash.fingerprint(text.encode()) % 2**64:016x}"
        )
        assert (
            component_by_text.setdefault(text, row["component_id"])
            == row["component_id"]
            <= row["doc_id"]
        )
    assert not texts


def test_stored_tokens_match_reference_tokenizer(spark, folder):
    expected, start = [], 0
    for doc_id, text in sorted(column(folder, "documents", "text").items()):
        token_ids = np.array(
            reference_token_ids(queries.STORE_TOKENIZER, text, 1), "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(queries.stored_tokens(spark, folder), expected)


def test_source_mix_is_150_percent_of_corpus_size(spark, folder):
    rows = collect_records(assert_no_python_udfs(queries.source_mix(spark, folder)))
    total_words = sum(
        len(words_in(text)) for text in column(folder, "documents", "text").values()
    )
    assert sum(row["taken"] for row in rows) == pytest.approx(1.5 * total_words, abs=10)
    assert all(row["taken"] <= 2 * row["size"] for row in rows)


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels = column(folder, "labels", "toxic")
    confusion_matrix = Counter()
    for row in collect_records(queries.toxicity_scores(spark, folder)):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        confusion_matrix[labels.get(row["doc_id"]), row["predicted"]] += row["held_out"]
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_quality_verdicts_match_unseen_labels(spark, folder):
    labels = column(folder, "labels", "quality")
    rows = collect_records(
        assert_no_python_udfs(queries.quality_verdicts(spark, folder))
    )
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98


def test_url_verdicts_match_reference_sql(spark, folder):
    verdicts_df = assert_no_python_udfs(queries.url_verdicts(spark, folder))
    assert assert_matches_sql(verdicts_df, queries_sql.URL_VERDICTS, folder) > 0


def write_corpus(folder, rows: list[tuple], toxic_ids: list[int]) -> pa.Schema:
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    schema = pa.schema(
        {
            **column_types,
            "n_chars": pa.int64(),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()),
        }
    )
    records = [
        {**dict(zip(column_types, row)), "n_chars": len(row[1] or "")} for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    labels = [{"doc_id": row[0], "toxic": int(row[0] in toxic_ids)} for row in rows]
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(labels, labels_schema), folder / "labels.parquet"
    )
    return schema


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    # The insult and the email address are synthetic.
    toxic_ids = list(range(100, 130))
    email = "jo@example.com"
    rows = [
        (n, generate_text(n, 30) + " quax" * (n in toxic_ids), "ab"[n % 2])
        for n in range(100, 400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, rows[50][1], "b"),
        (501, f"write to {email} soon", "c"),
    ]
    schema = write_corpus(tmp_path, rows, toxic_ids)
    output_dir = tmp_path / "out"

    def fail_stage(*_):
        raise OSError("cluster went away")

    with monkeypatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("pii", fail_stage)],
        )
        with pytest.raises(OSError, match="cluster went away"):
            corpus_pipeline.run(spark, str(tmp_path), output=str(output_dir))
    pieces = collect_records(
        corpus_pipeline.run(spark, str(tmp_path), output=str(output_dir))
    )

    stage_outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        [attempt_dir] = (output_dir / name).iterdir()
        assert pq.read_table(attempt_dir).schema == schema
        stage_outputs.append(collect_records(pq.read_table(attempt_dir)))
    non_toxic, deduplicated, pseudonymized, mixed = (
        Counter(row["doc_id"] for row in records) for records in stage_outputs
    )
    assert non_toxic == Counter(row[0] for row in rows if row[0] not in toxic_ids)
    assert non_toxic - deduplicated == Counter([2, 3, 10, None, None, 500])
    assert pseudonymized == deduplicated
    assert 501 in mixed and all(email not in row["text"] for row in stage_outputs[-1])
    assert all(count <= 2 * pseudonymized[doc_id] for doc_id, count in mixed.items())
    assert Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == mixed
    total_tokens = sum(
        len(reference_token_ids(queries.PACKING_TOKENIZER, row["text"], 2))
        for row in stage_outputs[-1]
    )
    assert sum(len(piece["ids"]) for piece in pieces) == 2 * total_tokens


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
