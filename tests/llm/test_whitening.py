import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.columns import create_local_df
from tallyhouse.llm import whitening
from tallyhouse.llm.queries import whitened_embeddings
from tallyhouse.llm.spectrum import count_eigenvalues_above, leading_eigenpairs
from tallyhouse.llm.whitening import Moments, Whitening, fit_whitening, whiten
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, data_dir, plan_of, collect_rows, read_sample_rows


def embeddings(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df).selectExpr(
        "*", "1 AS key", "2 AS vector", "3 AS whitened", "4 AS point"
    )


def make_matrix_with_spectrum(eigenvalues, seed):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )[0]
    matrix = (
        rotation @ np.diag(eigenvalues) @ rotation.T if seed else np.diag(eigenvalues)
    )
    return (matrix + matrix.T) / 2


@given(st.lists(st.integers(-3, 3), min_size=25, max_size=25), st.integers(-4, 4))
def test_inertia_counts_match_the_spectrum(entries, shift):
    matrix = np.reshape(entries, (5, 5)) + np.reshape(entries, (5, 5)).T * 1.0
    eigvals = np.linalg.eigvalsh(matrix)
    assert (
        (eigvals > shift + 1e-9).sum()
        <= count_eigenvalues_above(matrix, shift)
        <= (eigvals > shift - 1e-9).sum()
    )


@settings(deadline=None, max_examples=300)
@example([0.0, 0.0, 1e-9], 14)
@given(
    st.lists(
        st.sampled_from([0.0, 1e-9, 0.5, 1.0, 1 + 1e-13, 1 + 1e-7, 2.0, 1e6]),
        min_size=1,
        max_size=9,
    ),
    st.integers(0, 50),
)
def test_spectrum_slicing_finds_repeated_clustered_and_near_zero_eigenvalues(
    spectrum, seed
):
    matrix = make_matrix_with_spectrum(spectrum, seed)
    eigvals, eigvecs = leading_eigenpairs(matrix, 6)
    tolerance = 1e-12 * sum(spectrum)
    assert np.allclose(
        eigvals, sorted(spectrum, reverse=True)[:6], rtol=0, atol=tolerance
    )
    assert np.allclose(matrix @ eigvecs, eigvecs * eigvals, rtol=0, atol=tolerance)
    assert np.allclose(eigvecs.T @ eigvecs, np.eye(len(eigvals)), rtol=0, atol=1e-12)


def test_whitened_sample_embeddings_match_dense_solver(spark):
    rows = read_sample_rows(data_dir(), "embeddings")
    points = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    distinct = np.unique(points, axis=0)
    eigvals, eigvecs = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (points - distinct.mean(axis=0)) @ eigvecs[:, :-5:-1] / np.sqrt(eigvals[:-5:-1])
    )

    result = whitened_embeddings(spark, data_dir())
    assert "Exchange" not in plan_of(result)
    table = result.toArrow()
    actual = {
        name: table[name].to_numpy().reshape(-1, 4) for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in rows]
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"][:, 0]
        == ((len(distinct) * points - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        rtol=0,
        atol=1e-11,
    )
    assert np.allclose(actual["explained"], eigvals[:-5:-1] / eigvals.sum(), rtol=1e-12)
    assert (actual["identity_error"] < 1e-12).all()


def test_fit_deduplicates_vectors_and_merges_moments_across_tasks(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(whitening, "MERGE_FAN_IN", 2)
    vectors = 10**6 + np.random.default_rng(1).standard_normal((200, 3))
    model = fit_whitening(
        embeddings(spark, enumerate(vectors.tolist() + [vectors[0].tolist()] * 300))
    )
    assert model.moments.count == 200 and len(model.eigenvalues) == 3
    assert np.allclose(
        model.moments.covariance,
        np.cov(np.floor(256 * vectors).T, bias=True),
        rtol=1e-8,
    )


def test_whitening_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 0.0, 5.0]),
        (13, [0.0, -math.inf]),
    ]
    df = embeddings(
        spark,
        [(1, [0.0, 0.0]), (2, []), (None, [2 / 256]), (3, [2.9 / 256, 0.0])] * 2
        + invalid_rows,
    )
    model = fit_whitening(df)
    assert (model.moments.count, model.explained.tolist(), model.identity_error) == (
        2,
        [1.0, 0.0],
        0.0,
    )
    expected = [
        (1, -1.0, 0.0, 4),
        (2, -1.0, 0.0, 4),
        (None, 1.0, 0.0, 4),
        (3, 1.0, 0.0, 4),
    ] * 2
    assert_rows(
        whiten(df, model).selectExpr(
            "vec_id", "whitened[0]", "whitened[1]", "deviation"
        ),
        expected,
    )


def test_deviations_are_exact_until_overflow(spark):
    vectors = [
        (1, [0.0, 0.0]),
        (2, [3037000499.0]),
        (3, [3037000500.0]),
        (4, [1e300]),
        (5, [1e300] * 2),
    ]
    model = fit_whitening(embeddings(spark, vectors[:1]), grid=1)
    expected = [0, 3037000499**2, 3037000500**2, (2**63 - 1024) ** 2, None]
    assert_rows(
        whiten(embeddings(spark, vectors), model).drop("whitened"),
        enumerate(expected, 1),
    )


@given(
    st.lists(
        st.integers(-300, 300) | st.integers(-(2**63), 2**63 - 1),
        min_size=9,
        max_size=9,
    ),
    st.integers(1, 10**13),
    st.integers(0, 10**13),
)
def test_deviations_are_exact_for_any_row_count(entries, count, remainder):
    total = np.array(entries[:3], object) * count + remainder % count
    points = np.reshape(entries[3:], (2, 3))
    model = Whitening(1, Moments(count, total, np.eye(3)), np.ones(3), np.eye(3))
    expected = ((points.astype(object) * count - total) ** 2).sum(axis=1)
    assert model.deviations(points).to_pylist() == [
        value if value < 10**38 else None for value in expected
    ]


@pytest.mark.parametrize("count", [0, 50])
def test_reloaded_model_matches_original_on_new_vectors(spark, table, count):
    vectors = list(
        enumerate(np.random.default_rng(2).standard_normal((60, 6)).tolist())
    )
    model = fit_whitening(embeddings(spark, vectors[:count]))
    holdout_df = embeddings(spark, vectors[50:])
    model.save(table())
    assert Whitening.load(table()).explained.tolist() == model.explained.tolist()
    assert collect_rows(whiten(holdout_df, Whitening.load(table()))) == collect_rows(
        whiten(holdout_df, model)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_vectors_returns_no_rows(spark, rows):
    assert (
        collect_rows(
            whiten(embeddings(spark, rows), fit_whitening(embeddings(spark, rows)))
        )
        == []
    )
