"""Pitch zones of a shot as one column expression.

``x`` is the distance from the goal line (0-50) and ``y`` the position across
the pitch (0-100). The y edges derive from the goal (7.32 m), the six-yard box
(5.5 m) and the penalty area (11 m more) around the centre line at 50, and are
kept exactly as the double arithmetic produces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# y edges across the pitch: 50 - 3.66 - 5.5 - 11, 50 - 3.66 - 5.5, 50 - 3.66,
# 50 + 3.66, 50 + 3.66 + 5.5, 50 + 3.66 + 5.5 + 11, as computed in doubles.
Y_A = 29.840000000000003
Y_B = 40.84
Y_C = 46.34
Y_D = 53.66
Y_E = 59.16
Y_F = 70.16

# x edges from the goal line: six-yard box, penalty spot, penalty area,
# arc, and the long-range cut.
X_SIX = 5.5
X_SPOT = 11.0
X_BOX = 16.5
X_ARC = 20.15
X_LONG = 36.66

NO_ZONE = "no_zone"
PENALTY = "penalty"

ZONES = [
    "FL1", "FL2", "FL3", "FL4", "AG1", "AG2", "AG3", "AC1", "AC2", "AC3", "B1",
    "B2", "B3", "YF1", "YF2", "YF3", "YF4", "ZF1", "ZF2", "ZF3", "ZF4",
]


def shot_zone(x: Column, y: Column, situation: Column) -> Column:
    """The zone name, ``'penalty'`` for an unzoned penalty, else ``'no_zone'``.

    The band of ``x`` is found first, then that of ``y`` in it; NULL coordinates
    have no zone. The penalty-spot zone B1 excludes penalties, so a penalty taken
    from the spot is unzoned and callers drop it.

    Each edge is compared once or twice only: Java never compiles a method of more
    than 8000 bytes, and the code for a row of shots has to stay below that.
    """
    penalty = situation.eqNullSafe(PENALTY)

    def before_goal(name: str) -> Column:
        return F.when(y < Y_C, f"{name}1").when(y <= Y_D, f"{name}2").otherwise(f"{name}3")

    in_box = (
        F.when(y < Y_A, "FL1").when(y < Y_B, "FL2").when(y > Y_F, "FL4").when(y > Y_E, "FL3")
        .when(x < X_SIX, before_goal("AG")).when(x < X_SPOT, before_goal("AC"))
        .when((y > Y_B) & (y < Y_E) & ~penalty, "B1")
    )
    at_arc = F.when(y < Y_A, None).when(y <= 50.0, "B2").when(y <= Y_F, "B3")
    outside = F.when(y < 0.0, None).when(y <= Y_A, "YF1").when(y < 50.0, "YF2").when(y <= Y_F, "YF3").when(y <= 100.0, "YF4")
    far = F.when(y < 0.0, None).when(y <= Y_A, "ZF1").when(y < 50.0, "ZF2").when(y < Y_F, "ZF3").otherwise("ZF4")
    zone = (
        F.when(x.isNull() | y.isNull() | (x < 0.0), None)
        .when(x < X_BOX, in_box).when(x < X_ARC, at_arc).when(x < X_LONG, outside).otherwise(far)
    )
    return F.coalesce(zone, F.when(penalty, PENALTY).otherwise(NO_ZONE))
