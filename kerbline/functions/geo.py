"""SQL expressions for distances and map grid cells, computed from coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.functions.columns import with_columns

MEAN_EARTH_RADIUS = 6371008.8

# The WGS-84 ellipsoid, in metres.
EQUATOR_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563
POLE_RADIUS = EQUATOR_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Below this many degrees the local radii of curvature give the geodesic to within a micrometre.
SHORT_STEP_DEGREES = 0.005
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE_RADIANS = 1e-13

CELLS_PER_DEGREE = 1000
HAS_FIX = "NOT (lat = 0 AND lon = 0)"


def with_map_cells(readings_df: DataFrame) -> DataFrame:
    """Filter to readings with a GPS fix and add the grid cell columns ``cell_lat`` and ``cell_lon``."""
    return with_columns(
        readings_df.where(HAS_FIX),
        cell_lat=f"floor(lat * {CELLS_PER_DEGREE})",
        cell_lon=f"floor(lon * {CELLS_PER_DEGREE})",
    )


def great_circle_metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle distance in metres, using the haversine formula."""
    half_chord_squared = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return f"({2 * MEAN_EARTH_RADIUS}D * nanvl(asin(sqrt(abs({half_chord_squared}))), pi() / 2))"


def geodesic_metres(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the geodesic distance in metres on the WGS-84 ellipsoid.

    Consecutive bus positions are nearly always a few metres apart, so a closed-form approximation suffices.
    Only longer distances use the iterative Vincenty method.
    """
    is_long = (
        f"greatest(abs({lat2} - {lat1}), abs({lon2} - {lon1})) > {SHORT_STEP_DEGREES}D"
    )
    return f"if({is_long}, {_vincenty_distance(lat1, lon1, lat2, lon2)}, {_short_step_distance(lat1, lon1, lat2, lon2)})"


def _short_step_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    mid_lat = f"radians(({lat1} + {lat2}) / 2)"
    w_squared = f"(1 - {ECCENTRICITY_SQUARED}D * pow(sin({mid_lat}), 2))"
    north = f"radians({lat2} - {lat1}) * {1 - ECCENTRICITY_SQUARED}D / {w_squared}"
    east = f"radians({lon2} - {lon1}) * cos({mid_lat})"
    return f"{EQUATOR_RADIUS}D * sqrt((pow({north}, 2) + pow({east}, 2)) / {w_squared})"


def _vincenty_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the inverse method of Vincenty (1975), using the paper's notation.

    The state ``s`` holds the longitude on the auxiliary sphere and the corresponding arc length. Nearly
    antipodal points may not converge, in which case the last estimate is returned.
    """
    u1, u2 = (f"atan({1 - FLATTENING}D * tan(radians({lat})))" for lat in (lat1, lat2))
    initial_state = _struct(
        u1=u1, u2=u2, lam="double('inf')", moved="1D", sigma="0D", sin_alpha="0D"
    )

    f = f"{FLATTENING}D"
    cos2_alpha = "(1 - pow(s.sin_alpha, 2))"
    cos_2sm = f"if({cos2_alpha} > 0, cos(s.sigma) - 2 * sin(s.u1) * sin(s.u2) / {cos2_alpha}, 0)"
    lam = _let(
        "k",
        _struct(
            c=f"{f} / 16 * {cos2_alpha} * (4 + {f} * (4 - 3 * {cos2_alpha}))",
            cos_2sm=cos_2sm,
        ),
        f"""radians({lon2} - {lon1}) + (1 - k.c) * {f} * s.sin_alpha
            * (s.sigma + k.c * sin(s.sigma) * (k.cos_2sm + k.c * cos(s.sigma) * (2 * pow(k.cos_2sm, 2) - 1)))""",
    )
    sin_sigma = "hypot(cos(s.u2) * sin(lam), cos(s.u1) * sin(s.u2) - sin(s.u1) * cos(s.u2) * cos(lam))"
    next_state = _struct(
        u1="s.u1",
        u2="s.u2",
        lam="lam",
        moved="abs(lam - s.lam)",
        sigma=f"atan2({sin_sigma}, sin(s.u1) * sin(s.u2) + cos(s.u1) * cos(s.u2) * cos(lam))",
        sin_alpha=f"coalesce(try_divide(cos(s.u1) * cos(s.u2) * sin(lam), {sin_sigma}), 0)",
    )
    iteration = f"if(s.moved < {CONVERGENCE_TOLERANCE_RADIANS}, s, {_let('lam', lam, next_state)})"

    series = _struct(
        a="1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu)))",
        b="uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu)))",
        cos_2sm=cos_2sm,
    )
    distance = _let(
        "k",
        _let(
            "uu", f"{cos2_alpha} * {(EQUATOR_RADIUS / POLE_RADIUS) ** 2 - 1}D", series
        ),
        f"""{POLE_RADIUS}D * k.a * (s.sigma - k.b * sin(s.sigma) * (k.cos_2sm + k.b / 4
            * (cos(s.sigma) * (2 * pow(k.cos_2sm, 2) - 1)
               - k.b / 6 * k.cos_2sm * (4 * pow(sin(s.sigma), 2) - 3) * (4 * pow(k.cos_2sm, 2) - 3))))""",
    )
    return f"aggregate(array_repeat(0, {MAX_ITERATIONS}), {initial_state}, (s, i) -> {iteration}, s -> {distance})"


def _struct(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
