"""End-to-end pipeline tests. The injected insults and the password are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def run(spark, data_dir, rows, labels):
    corpus = add_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == corpus.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in (*stage_dfs[:-1], pieces_df)]


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = range(100, 300, 5)
    rows = [
        (n, generate_text(n) + " idiot loser" * (n in toxic_ids), "en", "abc"[n % 3])
        for n in range(100, 300)
    ]
    rows += [
        (300, f"{generate_text(300)} 1d10t l o s e r", "en", "a"),
        (301, generate_text(301, 3000), "en", "a"),
        (302, generate_text(301, 3000) + " more", "en", "b"),
        (303, f"{generate_text(303)} password=correct-horse-1", "en", "a"),
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, int(n in toxic_ids)) for n in range(100, 260)]
    non_toxic, deduplicated, redacted, mixed, pieces = run(
        spark, tmp_path, rows, labels
    )

    assert ids(rows) - ids(non_toxic) == Counter([*toxic_ids, 300])
    assert ids(non_toxic) - ids(deduplicated) == Counter([302, 2, 3, 13, 13, 2**63 - 1])
    assert ids(redacted) == ids(deduplicated)
    changed_texts = {row.text for row in redacted} - {row.text for row in deduplicated}
    assert changed_texts == {f"{generate_text(303)} password=[REDACTED]"}
    words_before, words_after = (
        sum(len((r.text or "").split()) for r in stage) for stage in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 10
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert ids(piece for piece in pieces if piece.piece == 0) == ids(mixed)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == [[]] * 5
