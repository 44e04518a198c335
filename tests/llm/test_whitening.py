import numpy as np
from pyspark.sql import functions as F

from geotrips.llm import whitening


def dense(vectors, wanted=16):
    """Whitened coordinates by a full eigendecomposition, with n, deviations and shares."""
    x = np.floor(64 * np.asarray(vectors, float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:wanted], directions[:, ::-1][:, :wanted]
    return n, ((n * x - sums) ** 2).sum(axis=1), (n * x - sums) / n @ directions / np.sqrt(values), values / (centred**2).sum() * n


def check(df, keys, vectors, wanted=16):
    n, deviations, whitened, explained = dense(vectors, wanted)
    got = df.toPandas()
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-10
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[keys].to_numpy()
    assert table.shape == whitened.shape
    assert np.abs(table * np.sign((table * whitened).sum(axis=0)) - whitened).max() < 1e-8
    assert np.allclose(got.groupby("component").explained.first(), explained, rtol=1e-9)
    assert (got.drop_duplicates("vec_id").set_index("vec_id").deviation.loc[keys].to_numpy() == deviations).all()


def test_equal_to_a_full_decomposition(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = table.collect()
    check(whitening.whiten_vectors(table.withColumn("n", F.lit(1))), [r.vec_id for r in rows], [r.embedding for r in rows])


def test_steep_spectra_and_more_dimensions_than_the_block_holds(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 70)) * np.geomspace(1000, 0.5, 70)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    check(whitening.whiten_vectors(df, components=4), [*range(400)], vectors, 4)


def test_copies_count_once_and_odd_rows_are_left_out(spark):
    rng = np.random.default_rng(3)
    good = [(i, rng.normal(size=3).tolist()) for i in range(20)]
    copies = [(100 + i, good[0][1]) for i in range(30)] + [good[1]]
    nan, inf = float("nan"), float("inf")
    odd = [(200, None), (201, [1.0, None, 2.0]), (202, [nan, 1.0, 1.0]), (203, [1.0, inf, 1.0]), (204, []), (205, [1.0, 2.0]), (206, [1e300, 0.0, 0.0])]
    df = spark.createDataFrame(good + copies + odd, "vec_id long, embedding array<double>")
    got = whitening.whiten_vectors(df)
    assert got.count() == 51 * 3
    rows = good + copies[:-1]
    check(got.dropDuplicates(["vec_id", "component"]), [i for i, _ in rows], [v for _, v in rows])


def test_tables_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.001, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten_vectors(df).collect() == [] == whitening.whiten_vectors(df.limit(0)).collect()
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten_vectors(line).collect()} == {1}


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(10**6, np.array([0]), np.array([1]), np.ones((1, 1)), np.ones(1), 1.0, 0.0)
    assert model.deviations(np.array([[3], [10**4]])) == [(3 * 10**6 - 1) ** 2, None]
