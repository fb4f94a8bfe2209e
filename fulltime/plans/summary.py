"""Summary reports over clean matches, team rows and the wide match table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.operators.stats import binary_auc, density_histogram, normal_ci
from fulltime.plans.features import build_match_features, match_table
from fulltime.plans.matches import ingest_match_results, regular_season, team_games
from fulltime.plans.season import season_frame


def _played_team_games(spark: SparkSession, root: str) -> DataFrame:
    return team_games(spark, root).where(F.col("score").isNotNull() & F.col("opp_score").isNotNull())


def win_rates(team_rows: DataFrame, by: str) -> DataFrame:
    """Wins, games and win rate per (competition_id, team, ``by``); draws are games, not wins."""
    return team_rows.groupBy("competition_id", "team", by).agg(
        F.count(F.lit(1)).alias("games"), F.sum("win").cast("bigint").alias("wins")
    ).withColumn("win_rate", F.col("wins") / F.col("games"))


def win_rate_home_away(spark: SparkSession, root: str) -> DataFrame:
    return win_rates(_played_team_games(spark, root), "side")


def win_rate_weekday(spark: SparkSession, root: str) -> DataFrame:
    return win_rates(_played_team_games(spark, root), "day_of_week")


def win_rate_night(spark: SparkSession, root: str) -> DataFrame:
    return win_rates(_played_team_games(spark, root), "night_game")


def _features(spark: SparkSession, root: str, features: DataFrame | None) -> DataFrame:
    """The wide match table: the one given (a stored copy, read once per report), else built."""
    return features if features is not None else build_match_features(spark, root)


def _season_features(spark: SparkSession, root: str, features: DataFrame | None) -> DataFrame:
    """The wide match table given, else one of rest days and per-game rates alone, which needs
    no league table."""
    if features is not None:
        return features
    return match_table(season_frame(spark, root), features=[
        "rest", "total_for_per_game", "total_against_per_game"])


def _played_regular(spark: SparkSession, root: str) -> DataFrame:
    return regular_season(ingest_match_results(spark, root)).where(F.col("played"))


def margin_by_pair(spark: SparkSession, root: str) -> DataFrame:
    """Mean home-minus-away margin per (competition, home team, away team)."""
    return _played_regular(spark, root).groupBy("competition_id", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("home_score") - F.col("away_score")).alias("mean_margin"))


def margin_by_position(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Mean margin per (home position, away position) before the match, all competitions."""
    feats = _features(spark, root, features)
    rows = feats.where(F.col("margin").isNotNull() & F.col("home_position").isNotNull()
                       & F.col("away_position").isNotNull())
    return rows.groupBy("home_position", "away_position").agg(
        F.count(F.lit(1)).alias("n"), F.avg("margin").alias("mean_margin"))


def margin_crosstab_positions(spark: SparkSession, root: str, table_size: int = 16,
                              features: DataFrame | None = None) -> DataFrame:
    """One row per home position, columns away_1..away_16 of mean margin, gaps 0.0."""
    long = margin_by_position(spark, root, features).where(F.col("home_position").between(1, table_size))
    positions = list(range(1, table_size + 1))
    wide = long.groupBy("home_position").pivot("away_position", positions).agg(F.first("mean_margin"))
    renamed = wide.select("home_position", *[F.col(str(p)).alias(f"away_{p}") for p in positions])
    return renamed.na.fill(0.0, [f"away_{p}" for p in positions])


def margin_crosstab_teams(spark: SparkSession, root: str) -> DataFrame:
    """Per competition, one row per home team with the mean margin against every club that
    played away there, as a map from club to margin."""
    return team_crosstab(margin_by_pair(spark, root))


def team_crosstab(pairs: DataFrame) -> DataFrame:
    """(competition_id, home_team, away_team, mean_margin) rows as ``margins``, one map per home
    team from each away team of the competition to the margin, 0.0 where the two never met.

    A map keeps the number of columns fixed however many competitions there are.
    """
    entry = F.struct("away_team", "mean_margin")
    rows = pairs.groupBy("competition_id", "home_team").agg(F.map_from_entries(F.collect_list(entry)).alias("met"))
    clubs = pairs.groupBy("competition_id").agg(F.sort_array(F.collect_set("away_team")).alias("clubs"))
    margins = F.transform("clubs", lambda club: F.coalesce(F.try_element_at("met", club), F.lit(0.0)))
    return rows.join(clubs, "competition_id").select(
        "competition_id", "home_team", F.map_from_arrays("clubs", margins).alias("margins"))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Density histogram of home and away scores, bins of six points from 0 to 66."""
    played = _played_regular(spark, root)
    scores = played.select(F.inline(F.array(
        F.struct(F.lit("home_score").alias("series"), F.col("home_score").alias("value")),
        F.struct(F.lit("away_score").alias("series"), F.col("away_score").alias("value")),
    )))
    return density_histogram(scores, "series", "value", width=6, bins=11)


def rest_spread_win_ci(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Home-win share by rest difference (-10..10) with a 95% normal interval."""
    feats = _season_features(spark, root, features)
    rows = feats.where(F.col("home_win").isNotNull() & F.col("rest_spread").between(-10, 10))
    agg = rows.groupBy("rest_spread").agg(
        F.count(F.lit(1)).alias("n"), F.avg("home_win").alias("mean_home_win"), F.stddev_samp("home_win").alias("sd"))
    low, high = normal_ci(F.col("mean_home_win"), F.col("sd"), F.col("n"))
    return agg.select("rest_spread", "n", "mean_home_win", "sd", low.alias("ci_low"), high.alias("ci_high"))


REGRESSION_PAIRS = [
    ("away_total_against_per_game", "home_score"),
    ("home_total_for_per_game", "home_score"),
    ("away_total_for_per_game", "away_score"),
    ("home_total_against_per_game", "away_score"),
]


def score_regression(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Least-squares line, r2 and correlation for four (x, y) pairs in one pass."""
    feats = _season_features(spark, root, features).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    aggs = []
    for i, (x, y) in enumerate(REGRESSION_PAIRS):
        xc, yc = F.col(x), F.col(y)
        aggs += [
            F.regr_count(yc, xc).alias(f"n{i}"),
            F.regr_slope(yc, xc).alias(f"s{i}"),
            F.regr_intercept(yc, xc).alias(f"i{i}"),
            F.corr(xc, yc).alias(f"c{i}"),
            F.var_pop(F.when(yc.isNotNull(), xc)).alias(f"v{i}"),
        ]
    one = feats.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").cast("bigint").alias("n"),
                 F.when(F.col(f"v{i}") > 0, F.col(f"s{i}")).alias("slope"), F.col(f"i{i}").alias("intercept"),
                 F.when(F.col(f"v{i}") > 0, F.col(f"c{i}") * F.col(f"c{i}")).alias("r2"),
                 F.when(F.col(f"v{i}") > 0, F.col(f"c{i}")).alias("correlation"))
        for i, (x, y) in enumerate(REGRESSION_PAIRS)
    ])
    return one.select(F.inline(rows))


def top_recent_matches(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent regular-season matches, ranked 1 = most recent."""
    cols = ["match_id", "match_ts", "home_team", "away_team", "home_odds", "away_odds", "home_score", "away_score"]
    top = regular_season(ingest_match_results(spark, root)).select(*cols).orderBy(
        F.col("match_ts").desc(), F.col("match_id").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("match_ts").desc(), F.col("match_id").desc()))
    return top.select(rank.cast("int").alias("rank"), *cols)


def odds_implied_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How well closing odds predicted home wins per competition season: MSE, RMSE, R2, AUC."""
    m = _played_regular(spark, root).where(
        (F.col("home_score") != F.col("away_score")) & (F.col("home_odds") > 1) & (F.col("away_odds") > 1))
    inv_h, inv_a = F.lit(1.0) / F.col("home_odds"), F.lit(1.0) / F.col("away_odds")
    rows = m.select("competition_id", "season", (inv_h / (inv_h + inv_a)).alias("p"),
                    (F.col("home_score") > F.col("away_score")).cast("int").alias("y"))
    err = rows.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("y") - F.col("p")) ** 2).alias("mse"),
        F.var_pop("y").alias("__var"))
    auc = binary_auc(rows, ["competition_id", "season"], "p", "y")
    return err.join(auc, ["competition_id", "season"], "left").select(
        "competition_id", "season", "n", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("__var") > 0, F.lit(1.0) - F.col("mse") / F.col("__var")).alias("r2"), "auc")
