import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute_force import (
    make_documents_df,
    replace_random_words,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from tests.support import failing_first_attempts
from themeloom.llm.bpe import Tokenizer
from themeloom.llm.frames import stored


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(40)}
    passage = random_text(rng, 100)
    prefixes = [random_text(rng, 150), random_text(rng, 150) + "?"]
    # Inject synthetic junk, duplicates and a shared passage among the clean documents.
    injected = [
        (50, "BUY$$$ " * 90),
        (51, None),
        (52, ""),
        (60, clean_texts[0]),
        (61, replace_random_words(rng, clean_texts[1], 2)),
        (2, clean_texts[2]),
    ]
    injected += [
        (70, prefixes[0] + passage),
        (71, prefixes[1] + passage),
        (None, random_text(rng, 90), None),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*clean_texts.items(), *injected])
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""))
        results.append(docs.collect())
        assert docs.dtypes == input_dtypes and preserves_clashing_columns(results[-1])

    filtered, deduplicated, trimmed, mixed = results
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean_texts, 2, 60, 61, 70, 71, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean_texts, 70, 71, None]
    )
    assert {row.doc_id: row.text for row in trimmed} == clean_texts | {
        70: prefixes[0],
        71: prefixes[1],
        None: injected[-1][1],
    }
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) == set(trimmed) and set(Counter(mixed).values()) == {1, 2}
    decoded = Tokenizer(spark).decode(corpus_pipeline.encode_tokens(spark, docs, ""))
    assert Counter(decoded.select("doc_id", "decoded").collect()) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(
    ("stage", "n_left"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (0, 2, 3, 0, 3))),
)
def test_stage_handles_null_and_empty_text(spark, stage, n_left):
    docs = make_documents_df(spark, [(None, None, None), (None, None, None), (1, "")])
    assert len(stage(spark, docs, "").collect()) == n_left


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "source", "n_tokens", "token_ids"]
        and result.isEmpty()
    )


def test_pipeline_preserves_long_text_when_materialization_tasks_retry(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        0: random_text(rng, 150_000),
        **{doc_id: random_text(rng, 100) for doc_id in range(1, 20)},
    }
    make_documents_df(spark, [*texts.items(), (20, texts[0])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with failing_first_attempts():
        encoded = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert set(
        Tokenizer(spark).decode(encoded).select("doc_id", "decoded").collect()
    ) == set(texts.items())
