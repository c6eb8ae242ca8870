import random

import pytest

import corpus_pipeline
from tablesmith.llm.corpus import SCHEMAS
from tablesmith.llm.queries import VOCABULARY_FILE, load_vocabulary
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import materialize
from tests.llm.corpora import (
    abusive,
    documents,
    apply_random_edits,
    prose,
    write_vocabulary,
)
from tests.support import assert_rows, collect_rows


@pytest.fixture
def folder_with(spark, tmp_path, monkeypatch):
    write_vocabulary(tmp_path / VOCABULARY_FILE)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))

    def write_tables(**tables):
        for name, schema in SCHEMAS.items():
            create_literal_df(spark, tables.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_rows(spark, folder_with):
    rng = random.Random(14)
    item = prose(random.Random(15), 40)
    rows = [
        (n, (prose if n % 4 else abusive)(rng, 150), "en", f"src{n % 7}")
        for n in range(200)
    ]
    injected_texts = [
        rows[1][1],
        apply_random_edits(rng, rows[2][1], 1),
        f"{prose(rng, 90)} {item}",
        None,
        "",
        prose(rng, 40_000),
    ]
    rows += [(n, text, None, None) for n, text in enumerate(injected_texts, 200)] + [
        rows[3],
        (None, "no id", "en", "src1"),
    ]
    training_rows = [
        (n, (prose if n % 4 else abusive)(rng, 150), "en", "src1", 0)
        for n in range(1_000, 1_160)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n, *_ in training_rows]
    data_dir = folder_with(
        documents=training_rows, labels=labels, benchmark=[(1, item)]
    )

    docs_df, ids = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_dtypes = (
            materialize(stage(spark, docs_df, data_dir)),
            docs_df.dtypes,
        )
        assert docs_df.dtypes == input_dtypes
        ids[name] = collect_rows(docs_df.select("doc_id"))
    non_toxic_ids = [(n,) for n in range(206) if n % 4 or n >= 200]
    assert_rows(ids["toxicity"], [*non_toxic_ids, (3,), (None,)])
    assert_rows(
        ids["near_duplicates"],
        [row for row in non_toxic_ids if row[0] not in (200, 201)],
    )
    assert_rows(
        ids["decontamination"],
        [row for row in non_toxic_ids if row[0] not in (200, 201, 202)],
    )
    assert set(ids["mixing"]) <= set(ids["decontamination"]) - {(203,), (204,)}
    assert max(map(ids["mixing"].count, ids["mixing"])) == 2

    packed_df = materialize(corpus_pipeline.pack_tokens(spark, docs_df, data_dir))
    assert_rows(
        packed_df.selectExpr(
            "explode(filter(doc_ids, (id, place) -> doc_offsets[place] = 0))"
        ),
        ids["mixing"],
    )
    assert packed_df.filter("size(array_distinct(doc_ids)) < size(doc_ids)").isEmpty()
    encode = load_vocabulary().encoding().encode_ordinary
    assert_rows(
        packed_df.selectExpr("sum(n_tokens)"),
        [(sum(len(encode(rows[n][1])) + 1 for (n,) in ids["mixing"]),)],
    )


def test_empty_tables_pass_through_every_stage(spark, folder_with):
    assert_rows(corpus_pipeline.run(spark, folder_with()), [])
