"""Quality learned from preferences: order of the scores, held-out accuracy, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkrank.llm import preferences, queries
from tests.llm.tables import ODD_TEXTS, prose, write_documents, write_labels


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.ranked_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and {r["quality"] for r in rows} == {0, 1}
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) >= 0.97
    assert all((r["score"] >= 0.7) == (r["predicted"] == 1) and 0 <= r["score"] <= 1 for r in rows)


def test_good_text_ranks_above_junk_and_every_row_has_a_score(spark, tmp_out):
    # Junk made up for the test: shouting and symbols.
    junk = ["!! ".join(prose(60, k).upper().split()) for k in range(40)] + ["*** ".join(prose(60, k).split()) for k in range(40)]
    texts = [*ODD_TEXTS, *(prose(60, k) for k in range(100, 260)), *junk, prose(30_000, 7)]
    write_documents(spark, tmp_out, texts)
    first_junk = len(ODD_TEXTS) + 160
    # Labels for every other document; some are null, and some have no document.
    write_labels(spark, tmp_out, [(k, int(k < first_junk), 0) for k in range(len(ODD_TEXTS), len(texts) - 1, 2)] + [(3, None, 0), (9_999, 1, 0), (10_000, 0, 0)])
    got = {r["doc_id"]: r["score"] for r in queries.ranked_documents(spark, str(tmp_out)).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    good = [got[k] for k in range(len(ODD_TEXTS), first_junk)]
    assert min(good) > max(got[k] for k in range(first_junk, len(texts) - 1))
    assert got[0] == got[1] and got[13] == got[14]


def test_all_labelled_documents_are_learned_from(spark, monkeypatch):
    monkeypatch.setattr(preferences, "GROUP", 50)
    seen = []
    fitted = preferences._fitted

    def spy(groups, penalty):
        for row in groups.collect():
            assert row["good"] and row["bad"]
            seen.append(len(row["once"]) // (4 * preferences.N_FEATURES))
        return fitted(groups, penalty)

    monkeypatch.setattr(preferences, "_fitted", spy)
    # Three bad texts, made up for the test, among many good ones.
    rows = [(k, prose(30, k) if k > 2 else "## " * (k + 20), int(k > 2)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = preferences.learned(docs, docs)
    assert len(seen) == 6 and sum(seen) == 300
    scores = {r["doc_id"]: r["score"] for r in preferences.scored(docs, model).collect()}
    assert all((scores[k] >= preferences.BORDER) == (k > 2) for k in range(300))


def test_without_preferences(spark):
    rows = spark.createDataFrame([(1, "one"), (1, "one"), (None, None)], "x long, weights string")
    for labels, expected in (([(1, 1)], 1.0), ([(1, 0)], 0.0), ([], preferences.BORDER)):
        model = preferences.learned(rows, spark.createDataFrame(labels, "x long, quality int"), id_col="x", text_col="weights")
        assert all(abs(r["score"] - expected) < 1e-9 for r in preferences.scored(rows, model, id_col="x", text_col="weights").collect())
    assert preferences.scored(rows.limit(0), model, id_col="x", text_col="weights").count() == 0


def test_features_do_not_depend_on_neighbours(monkeypatch):
    texts = [*ODD_TEXTS, prose(50, 1), prose(50, 2) + " " + prose(50, 2), "x"]
    alone = np.vstack([preferences.features(pa.array([text], pa.string())) for text in texts])
    assert np.allclose(preferences.features(pa.array(texts)), alone)
    monkeypatch.setattr(preferences, "BLOCK_BYTES", 100)
    assert np.allclose(preferences.features(pa.array([None, *texts]).slice(1)), alone)
