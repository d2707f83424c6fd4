"""Language identification on held-out documents and odd rows."""

import os

import numpy as np

from odd_rows import odd_documents
from wavelore.llm.language_id import WINDOW, ByteNetwork, fit_languages, predicted_languages, with_language


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = predicted_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_gradients_equal_differences_of_the_loss():
    network = ByteNetwork(["a", "b", "c"])
    network.tables = [t.astype("f8") for t in network.tables]
    network.output = network.output.astype("f8")
    rng = np.random.default_rng(1)
    windows, targets = rng.integers(97, 101, (6, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])
    loss = lambda: -np.log(network.softmax(network.responses(windows)[0])[np.arange(6), targets]).mean()
    for parameter, slope in zip([*network.tables, network.output], network.gradients(windows, targets)):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        parameter[place] += 1e-5
        above = loss()
        parameter[place] -= 2e-5
        assert np.isclose((above - loss()) / 2e-5, slope[place], rtol=1e-3)
        parameter[place] += 1e-5


def test_all_windows_of_a_text_count():
    network = ByteNetwork(["a", "b"])
    texts = [bytes([97 + i % 7]) * n for i, n in enumerate((0, 1, WINDOW, WINDOW + 1, 300_000, 5))]
    alone = np.vstack([network.chances([t]) for t in texts])
    assert np.allclose(network.chances(texts), alone, atol=1e-5)


def test_odd_rows(spark):
    documents = odd_documents(spark)
    known = documents.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'x', NULL) AS lang")
    rows = with_language(documents, fit_languages(known)).collect()
    assert len(rows) == documents.count()
    assert {r["lang_pred"] for r in rows if not (r["text"] or "").strip()} == {"und"}
    assert {(r["lang_pred"], r["lang_score"]) for r in rows if (r["text"] or "").strip()} == {("x", 1.0)}
    assert sorted(str(r[:5]) for r in rows) == sorted(str(r[:5]) for r in documents.collect())
    assert fit_languages(known.where("false")) is None
    assert {r["lang_pred"] for r in with_language(documents, None).collect()} == {"und"}
