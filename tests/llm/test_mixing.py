import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.llm.mixing import fit_domains, mix, repeat_by_rate


@pytest.fixture(scope="module")
def model(docs):
    return fit_domains(docs.select("text", F.col("lang").alias("domain")))


def token_shares(mixed):
    rows = mixed.select("tokens", "posteriors", "rate").collect()
    total = np.sum([r.rate * r.tokens * np.array(r.posteriors) for r in rows], axis=0)
    return total / total.sum(), min(r.rate for r in rows)


def test_rates_meet_targets(docs, model):
    some = docs.where("n_chars is null or n_chars < 10000")
    shares, least = token_shares(mix(some, model, {"aa": 0.2, "bb": 0.5, "cc": 0.3}))
    assert np.allclose(shares, [0.2, 0.5, 0.3], atol=1e-3) and least >= 0
    shares, least = token_shares(mix(some, model, {"aa": 0.2, "bb": 0.5, "cc": 0.3}, least=1.0))
    assert np.allclose(shares, [0.2, 0.5, 0.3], atol=1e-2) and least >= 1


def test_every_document_stays_with_a_least_rate(docs, model):
    again = repeat_by_rate(mix(docs, model, {"aa": 1.5, "bb": 1.0, "cc": 1.0}, least=1.0, relative=True))
    assert again.columns == docs.columns
    assert {r.doc_id for r in again.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert again.count() > docs.count()


def test_odd_tables(docs, no_docs, model):
    assert mix(no_docs, model, {"aa": 1.0}).count() == 0
    for labelled in (no_docs, docs.where("lang = 'aa'")):
        alone = fit_domains(labelled.select("text", F.col("lang").alias("domain")))
        assert {round(r.rate, 6) for r in mix(docs, alone, {"aa": 1.0}).select("rate").collect()} == {1.0}
