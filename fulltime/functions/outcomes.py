"""Outcome of a match from one team's side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulltime.params import RULES


def played(score: Column, opp_score: Column) -> Column:
    return score.isNotNull() & opp_score.isNotNull()


def win(score: Column, opp_score: Column) -> Column:
    """1 / 0 for a played match, null when unplayed."""
    return F.when(played(score, opp_score), (score > opp_score).cast("int"))


def loss(score: Column, opp_score: Column) -> Column:
    return F.when(played(score, opp_score), (score < opp_score).cast("int"))


def draw(score: Column, opp_score: Column) -> Column:
    return F.when(played(score, opp_score), (score == opp_score).cast("int"))


def points(score: Column, opp_score: Column) -> Column:
    """League points earned; an unplayed match earns none."""
    return (
        F.when(~played(score, opp_score), F.lit(0))
        .when(score > opp_score, F.lit(RULES.win_points))
        .when(score < opp_score, F.lit(RULES.loss_points))
        .otherwise(F.lit(RULES.draw_points))
    )


def result(score: Column, opp_score: Column) -> Column:
    """1.0 win, 0.0 loss, null for a draw or an unplayed match."""
    return F.when(score > opp_score, F.lit(1.0)).when(score < opp_score, F.lit(0.0)).cast("double")


def record_letter(score: Column, opp_score: Column) -> Column:
    """W, L, D, or '-' for an unplayed match."""
    return (
        F.when(~played(score, opp_score), F.lit("-"))
        .when(score > opp_score, F.lit("W"))
        .when(score < opp_score, F.lit("L"))
        .otherwise(F.lit("D"))
    )
