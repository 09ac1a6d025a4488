"""League tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tabulark.operators.ranking import with_ordinal

LEAGUE_KEYS = ["season", "league"]
POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1


def compute_league_tables(matches_df: DataFrame) -> DataFrame:
    """Compute each team's record and ``place``, ranked by points, goal difference and goals scored.

    Teams tied on all three share a place. Matches are deduplicated, and count only if they have two different teams
    and both goal counts are non-negative.
    """
    valid_df = matches_df.filter(
        "home_team <> away_team AND home_goals >= 0 AND away_goals >= 0"
    )
    valid_df = valid_df.select(
        *LEAGUE_KEYS, "match_date", "home_team", "away_team", "home_goals", "away_goals"
    ).distinct()
    unpivot_expr = "stack(2, home_team, home_goals, away_goals, away_team, away_goals, home_goals) AS (team, scored, conceded)"
    goal_diff = col("scored") - col("conceded")
    team_stats = valid_df.selectExpr(*LEAGUE_KEYS, unpivot_expr).groupBy(
        *LEAGUE_KEYS, "team"
    )
    team_stats = team_stats.agg(
        count("*").alias("played"),
        count_if(goal_diff > 0).alias("won"),
        count_if(goal_diff == 0).alias("drawn"),
        count_if(goal_diff < 0).alias("lost"),
        F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"),
    )
    team_stats = team_stats.withColumn(
        "points", POINTS_FOR_WIN * col("won") + POINTS_FOR_DRAW * col("drawn")
    )

    rank_columns = ["points", "difference", "goals_for"]
    with_diff_df = team_stats.withColumn(
        "difference", col("goals_for") - col("goals_against")
    )
    ranked_df = with_ordinal(
        with_diff_df, LEAGUE_KEYS, [*map(desc, rank_columns), "team"]
    )
    places_df = ranked_df.groupBy(*LEAGUE_KEYS, *rank_columns).agg(
        (F.min("ordinal") + 1).cast("int").alias("place")
    )
    return ranked_df.join(places_df, [*LEAGUE_KEYS, *rank_columns]).select(
        *team_stats.columns, "place"
    )
