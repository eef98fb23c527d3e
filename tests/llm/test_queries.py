"""Tests for the built-in queries on full sample tables, against brute force or held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pandas as pd
import pytest

from tests.llm import brute_force
from tillwatch.llm import queries


@pytest.fixture
def run(spark, sample_dir):
    """Return a function that runs a query and joins its result to the documents and labels."""

    def run_and_join_documents(query) -> pd.DataFrame:
        docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
        labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
        result = query(spark, sample_dir).toArrow().to_pandas()
        assert set(result.doc_id) == set(docs.doc_id)
        return (
            docs.merge(labels, how="left")
            .merge(result, on="doc_id")
            .sort_values("doc_id")
        )

    return run_and_join_documents


def compute_fold_ids(result: pd.DataFrame, num_folds: int) -> pd.Series:
    return result.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )


def test_embedding_near_duplicates(spark, sample_dir):
    embeddings = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    actual = queries.embedding_near_duplicates(spark, sample_dir).collect()
    expected = brute_force.cosine_groups(
        dict(zip(embeddings.vec_id, embeddings.embedding)), 0.95
    )
    assert {row.vec_id: row[1:] for row in actual} == expected


def test_document_languages(run):
    result = run(queries.document_languages)
    assert (result.held_out == (compute_fold_ids(result, 4) == 2)).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98
    assert result.rejected[result.quality == 1].mean() <= 0.01


def test_source_mix(run):
    result = run(queries.source_mix)
    assert result["size"].tolist() == [
        len(brute_force.words(text)) for text in result.text
    ]
    targets = brute_force.mix_targets(result.groupby("source")["size"].sum().to_dict())
    assert result.target.tolist() == pytest.approx(result.source.map(targets).tolist())
    assert result.taken.sum() == pytest.approx(result["size"].sum(), rel=0.1)


def test_quality_scores(run):
    result = run(queries.quality_scores)
    assert (result.held_out == (compute_fold_ids(result, 5) == 0)).all()
    assert (result.predicted == (result.score >= 0.3)).all()
    held_out = result[result.held_out].dropna(subset="quality")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85


def test_personal_data(run):
    for row in run(queries.personal_data).itertuples():
        spans = brute_force.find_base_spans(row.text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [
            serialized_spans.count(pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_token_file_round_trip(run, tokenizer):
    start = 0
    for row in run(queries.token_file_round_trip).itertuples():
        ids = brute_force.token_ids(row.text, tokenizer, 2)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == brute_force.checksum(ids)
        start += len(ids)


def test_balanced_shards(run):
    result = run(queries.balanced_shards)
    sizes = result.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16))
    assert (sizes - sizes.mean()).abs().max() <= result["size"].max()
    assert set(result.law) == {"bytes"} and result.grown_shard.isna().all()


def test_simhash_near_duplicates(run):
    result = run(queries.simhash_near_duplicates)
    fingerprints = dict(zip(result.doc_id, map(brute_force.fingerprint, result.text)))
    assert result.fingerprint.tolist() == [
        f"{value:016x}" for value in fingerprints.values()
    ]
    assert dict(zip(result.doc_id, result.component_id)) == brute_force.hamming_groups(
        fingerprints, 4
    )


def test_quality_verdicts(run):
    result = run(queries.quality_verdicts)
    counts = result[list(queries.COUNT_COLUMNS)].itertuples(index=False)
    assert list(map(tuple, counts)) == list(map(brute_force.text_counts, result.text))
    pass_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_packed_sequences(run, tokenizer):
    sequence_lengths = run(queries.packed_sequences).groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() >= 0.995 * 2048
