"""The dashboard panels, computed from the profile rows of the selected items.

Each panel takes ``rows``: rows of the item profile (one per selected item, see
``CatalogModel.profile``), optionally carrying *key* columns that name the filter state that
selected them.  With no keys a panel answers one filter state; with keys it answers many
states in one job, grouping by them.  The same code serves a single dashboard refresh and a
batch over thousands of stored selections, and no panel joins the link tables again: genre,
platform and store values come from the profile's arrays.

Medians are exact and computed from histograms: the rows are reduced to one row per group
and value with its total weight (a map-side combined aggregation), and a running sum over
each group's distinct values finds the middle value or values.  A group never holds more rows
than it has distinct values, however many items it covers.  Ratings are taken in integer
hundredths, so the median of an even count is an exact half hundredth and rounds half up.
The KPI medians weight each item by its genre count times its platform count, which is what a
median over the genre x platform fan-out gives, without building the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetlake.functions import hundredths, round_half_up_from_hundredths
from facetlake.operators.filters import top_value_names

TREND_BEFORE_YEAR = 2029


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key group in ``order``.

    Without keys this is an ordered limit (a single top-k).  With keys it is a ranked window
    filtered to ``n``; Spark limits each group map-side before the shuffle, so even a group
    holding most rows sends at most ``n`` rows per partition.
    """
    if not keys:
        out = df.orderBy(*order).limit(n)
        if rank:
            out = out.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
        return out
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    out = df.withColumn("_rn", rn).where(F.col("_rn") <= n)
    if rank:
        return out.withColumnRenamed("_rn", rank).withColumn(rank, F.col(rank).cast("int"))
    return out.drop("_rn")


def _ordered(df: DataFrame, keys: list[str], *order) -> DataFrame:
    """Orders a single state's result; keyed results are left unordered (they are joined on)."""
    return df if keys else df.orderBy(*order)


def median_from_histogram(hist: DataFrame, groups: list[str], value: str, weight: str) -> DataFrame:
    """Exact (interpolated) median per group from (groups..., value, weight) histogram rows.

    With total weight W, the median is the mean of the values at 0-based positions
    floor((W - 1) / 2) and floor(W / 2) of the expanded sorted sequence.
    """
    grp = Window.partitionBy(*groups)
    run = grp.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_cum", F.sum(weight).over(run)).withColumn("_tot", F.sum(weight).over(grp))
    h = h.withColumn("_prev", F.col("_cum") - F.col(weight))
    lo_k = F.floor((F.col("_tot") - 1) / 2)
    hi_k = F.floor(F.col("_tot") / 2)

    def covers(k):
        return F.when((F.col("_prev") <= k) & (k < F.col("_cum")), F.col(value))

    out = h.groupBy(*groups).agg(F.min(covers(lo_k)).alias("_lo"), F.min(covers(hi_k)).alias("_hi"))
    return out.select(*groups, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias("median"))


# ---- headline figures ---------------------------------------------------------------------

def kpis(rows: DataFrame, keys: list[str] = (), weighted: bool = True) -> DataFrame:
    """Items, median rating and playtime, and distinct genres and platforms per filter state.

    Each item row is turned, in one scan, into histogram entries (one for the item, one per
    positive rating and playtime, one per genre and platform name), and one aggregation by
    (state, kind, value) reduces them.  All five figures are read from that small result.
    """
    keys = list(keys)
    w = (F.size("genres") * F.size("platforms")).cast("bigint") if weighted else F.lit(1).cast("bigint")
    entry_type = "array<struct<kind:string,num:bigint,name:string,w:bigint>>"
    none_num, none_name = F.lit(None).cast("bigint"), F.lit(None).cast("string")

    def one(kind, num, weight):
        return F.arrays_zip(F.array(F.lit(kind)), F.array(num), F.array(none_name), F.array(weight)).cast(entry_type)

    def names(kind, col):
        n = F.size(col)
        return F.arrays_zip(
            F.array_repeat(F.lit(kind), n), F.array_repeat(none_num, n), F.col(col), F.array_repeat(F.lit(1).cast("bigint"), n)
        ).cast(entry_type)

    empty = F.array().cast(entry_type)
    entries_col = F.concat(
        one("n", none_num, F.lit(1).cast("bigint")),
        F.when(F.col("rating") > 0, one("r", hundredths("rating"), w)).otherwise(empty),
        F.when(F.col("playtime") > 0, one("p", F.col("playtime").cast("bigint"), w)).otherwise(empty),
        names("g", "genres"),
        names("q", "platforms"),
    )
    # One scan: every item row becomes its histogram entries in a single explode.
    entries = rows.select(*keys, F.explode(entries_col).alias("e")).select(*keys, "e.*")
    hist = entries.where(F.col("w") > 0).groupBy(*keys, "kind", "num", "name").agg(F.sum("w").alias("w"))
    medians = median_from_histogram(hist.where(F.col("kind").isin("r", "p")), keys + ["kind"], "num", "w")
    counts = hist.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "n", F.col("w"))), F.lit(0)).cast("bigint").alias("total_games"),
        F.count(F.when(F.col("kind") == "g", F.lit(1))).cast("bigint").alias("total_genres"),
        F.count(F.when(F.col("kind") == "q", F.lit(1))).cast("bigint").alias("total_platforms"),
    )
    med = medians.groupBy(*keys).agg(
        F.max(F.when(F.col("kind") == "r", F.col("median"))).alias("_mr"),
        F.max(F.when(F.col("kind") == "p", F.col("median"))).alias("_mp"),
    )
    out = counts.join(med, keys, "left") if keys else _single_row(counts, med)
    return out.select(
        *keys,
        "total_games",
        round_half_up_from_hundredths("_mr").alias("median_rating"),
        F.round(F.col("_mp"), 1).alias("median_playtime_hrs"),
        "total_genres",
        "total_platforms",
    )


def _single_row(counts: DataFrame, med: DataFrame) -> DataFrame:
    """Puts two one-row results side by side through one aggregation (no join)."""
    a = counts.select("total_games", "total_genres", "total_platforms", F.lit(None).cast("double").alias("_mr"),
                      F.lit(None).cast("double").alias("_mp"))
    b = med.select(F.lit(None).cast("bigint").alias("total_games"), F.lit(None).cast("bigint").alias("total_genres"),
                   F.lit(None).cast("bigint").alias("total_platforms"), "_mr", "_mp")
    both = a.unionByName(b)
    return both.agg(
        F.coalesce(F.max("total_games"), F.lit(0)).cast("bigint").alias("total_games"),
        F.coalesce(F.max("total_genres"), F.lit(0)).cast("bigint").alias("total_genres"),
        F.coalesce(F.max("total_platforms"), F.lit(0)).cast("bigint").alias("total_platforms"),
        F.max("_mr").alias("_mr"),
        F.max("_mp").alias("_mp"),
    )


def approx_kpis(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Headline figures with sketch-based medians and distinct counts for very large catalogues.

    Distinct counts use HyperLogLog++ (about 1% error).  The weighted medians repeat each
    item's value by its weight inside the scan and feed a streaming quantile summary that
    merges map-side, so the repeated rows are never shuffled.  The medians are values of
    actual items.  One aggregation gives the single result row.
    """
    w = (F.size("genres") * F.size("platforms")).cast("int")
    base = rows.select(
        "item_id",
        F.when(F.col("rating") > 0, F.col("rating")).alias("r"),
        F.when(F.col("playtime") > 0, F.col("playtime").cast("double")).alias("pt"),
        "genres",
        "platforms",
        w.alias("w"),
    )
    names = F.concat(
        F.transform("genres", lambda g: F.struct(F.lit(1).alias("k"), g.alias("v"))),
        F.transform("platforms", lambda p: F.struct(F.lit(2).alias("k"), p.alias("v"))),
        F.array_repeat(F.struct(F.lit(0).alias("k"), F.lit(None).cast("string").alias("v")), F.col("w")),
    )
    ex = base.select("item_id", "r", "pt", F.explode(names).alias("e"))
    is_item = F.col("e.k") == 0
    return ex.agg(
        F.approx_count_distinct(F.when(is_item, F.col("item_id")), 0.01).cast("bigint").alias("total_games"),
        F.percentile_approx(F.when(is_item, F.col("r")), 0.5, accuracy).alias("median_rating"),
        F.percentile_approx(F.when(is_item, F.col("pt")), 0.5, accuracy).alias("median_playtime_hrs"),
        F.approx_count_distinct(F.when(F.col("e.k") == 1, F.col("e.v")), 0.01).cast("bigint").alias("total_genres"),
        F.approx_count_distinct(F.when(F.col("e.k") == 2, F.col("e.v")), 0.01).cast("bigint").alias("total_platforms"),
    )


# ---- breakdowns ---------------------------------------------------------------------------


def top_facet(rows: DataFrame, facet: str, keys: list[str] = (), n: int = 10) -> DataFrame:
    """The ``n`` values of ``facet`` carried by the most selected items (ties by name)."""
    keys = list(keys)
    col = f"{facet}_name"
    counts = (
        rows.select(*keys, F.explode(f"{facet}s").alias(col))
        .groupBy(*keys, col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("game_count"))
    )
    out = top_n(counts, keys, [F.col("game_count").desc(), F.col(col).asc()], n)
    return _ordered(out.select(*keys, col, "game_count"), keys, F.col("game_count").desc(), F.col(col).asc())


def _axis_cells(rows: DataFrame, keys: list[str], genres: list[str], platforms: list[str], **extra) -> DataFrame:
    """(keys..., genre_name, platform_name, extra...) for each selected item's axis cells."""
    g = F.array_intersect("genres", F.array(*[F.lit(x) for x in genres]).cast("array<string>"))
    p = F.array_intersect("platforms", F.array(*[F.lit(x) for x in platforms]).cast("array<string>"))
    cols = [c.alias(name) for name, c in extra.items()]
    step = rows.select(*keys, *cols, F.explode(g).alias("genre_name"), p.alias("_p"))
    return step.select(*keys, *extra, "genre_name", F.explode("_p").alias("platform_name"))


def facet_matrix(rows: DataFrame, model, keys: list[str] = (), n_genres: int = 10, n_platforms: int = 8) -> DataFrame:
    """Selected items per (genre, platform) cell of the catalogue's top genres x platforms.

    The axes are the catalogue-wide top values (at most ``n`` names each, so they are passed
    to the executors as literals); a selected item counts in every axis cell it carries.
    """
    keys = list(keys)
    cells = _axis_cells(rows, keys, top_value_names(model, "genre", n_genres), top_value_names(model, "platform", n_platforms))
    out = cells.groupBy(*keys, "genre_name", "platform_name").agg(F.count(F.lit(1)).cast("bigint").alias("game_count"))
    return _ordered(
        out.select(*keys, "genre_name", "platform_name", "game_count"),
        keys,
        F.col("genre_name").asc(),
        F.col("game_count").desc(),
        F.col("platform_name").asc(),
    )


def median_by_facet_pair(
    rows: DataFrame,
    model,
    keys: list[str] = (),
    n_genres: int = 8,
    n_platforms: int = 5,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Median positive rating per (genre, platform) cell of the top genres x platforms."""
    keys = list(keys)
    rated = rows.where(F.col("rating") > 0)
    gs, ps = top_value_names(model, "genre", n_genres), top_value_names(model, "platform", n_platforms)
    cell = ["genre_name", "platform_name"]
    if approximate:
        cells = _axis_cells(rated, keys, gs, ps, rating=F.col("rating"))
        out = cells.groupBy(*keys, *cell).agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))
    else:
        cells = _axis_cells(rated, keys, gs, ps, h=hundredths("rating"))
        hist = cells.groupBy(*keys, *cell, "h").agg(F.count(F.lit(1)).alias("w"))
        med = median_from_histogram(hist, keys + cell, "h", "w")
        out = med.select(*keys, *cell, round_half_up_from_hundredths("median").alias("median_rating"))
    out = out.where(F.col("median_rating").isNotNull()).select(*keys, *cell, "median_rating")
    return _ordered(out, keys, F.col("genre_name").asc(), F.col("platform_name").asc())


def items_per_year(rows: DataFrame, keys: list[str] = (), before: int = TREND_BEFORE_YEAR) -> DataFrame:
    """Selected dated items per release year, for years before ``before``."""
    keys = list(keys)
    dated = rows.where(F.col("released").isNotNull() & (F.year("released") < before))
    out = dated.groupBy(*keys, F.year("released").alias("release_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("game_count")
    )
    return _ordered(out, keys, "release_year")


def rating_bucket(col: str = "rating") -> Column:
    """Rating rounded half up to the nearest 0.5, as decimal(3,1). Quarters are exact in binary, so ties are too."""
    idx = F.floor(F.col(col) * 2 + F.lit(0.5))
    return (idx / F.lit(2.0)).cast("decimal(3,1)")


def rating_histogram(rows: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Selected rated items per half-point rating bucket."""
    keys = list(keys)
    out = (
        rows.where(F.col("rating") > 0)
        .groupBy(*keys, rating_bucket().alias("rating_bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("game_count"))
    )
    return _ordered(out, keys, "rating_bucket")


def metric_scatter(rows: DataFrame, keys: list[str] = ()) -> DataFrame:
    """One point per selected item rated and played: rating, playtime and maturity."""
    pts = rows.where((F.col("rating") > 0) & (F.col("playtime") > 0))
    return pts.select(
        *keys,
        F.round("rating", 2).alias("rating"),
        F.col("playtime").alias("playtime_hrs"),
        F.col("maturity").alias("esrb"),
    )


def top_items(rows: DataFrame, keys: list[str] = (), n: int = 100, rank: str | None = None) -> DataFrame:
    """The ``n`` best-rated selected items: rating, then ratings count, both descending.

    Ties left after both go to the smaller item id.  With ``rank`` the 1-based position is
    returned in a column of that name.
    """
    keys = list(keys)
    rated = rows.where(F.col("rating") > 0)
    order = [F.col("rating").desc(), F.col("ratings_count").desc(), F.col("item_id").asc()]
    best = top_n(rated, keys, order, n, rank="_rank")
    out = best.select(
        *keys,
        "_rank",
        F.col("name").alias("game"),
        F.year("released").alias("year"),
        F.col("maturity").alias("esrb"),
        F.round("rating", 2).alias("rating"),
        F.col("playtime").alias("playtime_hrs"),
        "ratings_count",
        "reviews_count",
    )
    out = _ordered(out, keys, "_rank")
    return out.withColumnRenamed("_rank", rank) if rank else out.drop("_rank")


# ---- dropdown options ---------------------------------------------------------------------


def year_options(model) -> DataFrame:
    years = model.items.where(F.col("released").isNotNull()).select(F.year("released").alias("y")).distinct()
    return years.orderBy(F.col("y").desc()).select(F.col("y").cast("string").alias("release_year"))


def facet_options(model, facet: str) -> DataFrame:
    col = model.spec.facet(facet).value_column
    return model.links(facet).select(col).distinct().orderBy(F.col(col).asc())


def maturity_options(model) -> DataFrame:
    return model.items.select(F.col("maturity").alias("esrb_name")).distinct().orderBy("esrb_name")
