"""Integrity audits over staged feed rows.

The declared constraints of the stored tables (required columns, length
limits, enumerations, unique and foreign keys, mandatory children and checks)
run as data-quality jobs over every normalized feed record, before any
validation. Each audit returns ``(table_name, rule, row_key)`` with one row
per violation; ``row_key`` is the record's ``ord`` as text, with ``:`` and the
0-based list position appended for list elements.

Row-level rules are narrow projections (no shuffle). Unique keys are grouped
with map-side partial counts, and foreign keys are anti-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlake.functions.columns import LANDING_TYPES, STATUSES
from launchlake.operators import normalize as N

AUDIT_SCHEMA = "table_name string, rule string, row_key string"


class Staged:
    """The normalized, unvalidated rows of the seven feeds."""

    def __init__(self, feeds: dict[str, DataFrame]):
        self.rockets = N.staged_rockets(feeds["rocket_feed"])
        self.cores = N.normalize_cores(feeds["core_feed"])
        self.launch_pads = N.flatten_launch_pads(feeds["launchpad_feed"])
        self.landing_pads = N.flatten_landing_pads(feeds["landpad_feed"])
        self.payloads = N.normalize_payloads(feeds["payload_feed"])
        self.missions = N.staged_missions(feeds["mission_feed"])
        self.mission_payloads = N.explode_mission_payloads(feeds["mission_feed"])
        self.launches = N.flatten_launches(feeds["launch_feed"])
        self.launch_cores = N.explode_launch_cores(feeds["launch_feed"])
        self.launch_payloads = N.explode_launch_payloads(feeds["launch_feed"])
        self.payload_customers = self.payloads.select(
            "ord", F.posexplode("customers").alias("pos", "name")
        )
        self.launch_core_lists = feeds["launch_feed"].select("ord", F.col("rocket.first_stage.cores").alias("cores"))


def record_key() -> Column:
    return F.col("ord").cast("string")


def element_key() -> Column:
    return F.concat_ws(":", F.col("ord").cast("string"), F.col("pos").cast("string"))


def _row_rules(df: DataFrame, table: str, key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df``: every failing rule of a row becomes one row."""
    if not rules:
        return df.sparkSession.createDataFrame([], AUDIT_SCHEMA)
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return df.select(
        F.lit(table).alias("table_name"), F.explode(hits).alias("rule"), key.alias("row_key")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Required (not null) columns per staged table.
REQUIRED = {
    "rockets": ["active", "company", "country", "name", "full_name", "weight", "leo_payload_weight"],
    "cores": ["serial_id", "status", "reuse_count"],
    "launch_pads": [
        "name", "full_name", "status", "attempted_launches", "successful_launches",
        "location_name", "region", "lat", "lon",
    ],
    "landing_pads": [
        "name", "full_name", "status", "attempted_landings", "successful_landings",
        "location_name", "region", "lat", "lon", "landing_type",
    ],
    "payloads": ["name", "type", "manufacturer"],
    "missions": ["name", "full_name"],
    "launches": ["full_name", "launch_date", "rocket_name", "launch_pad_name"],
    "launch_cores": ["serial_id", "land_intent"],
}

# Character limits of the varchar columns per staged table.
LENGTHS = {
    "rockets": {"name": 20, "full_name": 50, "company": 100, "country": 50},
    "cores": {"serial_id": 10},
    "launch_pads": {"name": 20, "full_name": 50, "location_name": 100, "region": 50},
    "landing_pads": {"name": 20, "full_name": 50, "location_name": 100, "region": 50},
    "payloads": {"name": 50, "type": 50, "manufacturer": 100},
    "payload_customers": {"name": 50},
    "missions": {"name": 20, "full_name": 100},
    "launches": {"full_name": 100},
}

# Natural keys per staged table.
UNIQUE = {
    "rockets": "name",
    "cores": "serial_id",
    "launch_pads": "name",
    "landing_pads": "name",
    "payloads": "name",
    "missions": "name",
    "launches": "full_name",
}


def _frames(s: Staged) -> dict[str, tuple[DataFrame, Column]]:
    return {
        "rockets": (s.rockets, record_key()),
        "cores": (s.cores, record_key()),
        "launch_pads": (s.launch_pads, record_key()),
        "landing_pads": (s.landing_pads, record_key()),
        "payloads": (s.payloads, record_key()),
        "payload_customers": (s.payload_customers, element_key()),
        "missions": (s.missions, record_key()),
        "launches": (s.launches, record_key()),
        "launch_cores": (s.launch_cores, element_key()),
    }


def audit_required(s: Staged) -> DataFrame:
    frames = _frames(s)
    return _union(
        [
            _row_rules(frames[t][0], t, frames[t][1], [(f"required:{c}", F.col(c).isNull()) for c in cols])
            for t, cols in REQUIRED.items()
        ]
    )


def audit_lengths(s: Staged) -> DataFrame:
    frames = _frames(s)
    return _union(
        [
            _row_rules(
                frames[t][0],
                t,
                frames[t][1],
                [(f"length:{c}", F.coalesce(F.length(F.rtrim(c)) > n, F.lit(False))) for c, n in limits.items()],
            )
            for t, limits in LENGTHS.items()
        ]
    )


def audit_enums(s: Staged) -> DataFrame:
    def outside(c: str, domain: tuple[str, ...]) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(*domain)

    return _union(
        [
            _row_rules(s.cores, "cores", record_key(), [("enum:status", outside("status", STATUSES))]),
            _row_rules(s.launch_pads, "launch_pads", record_key(), [("enum:status", outside("status", STATUSES))]),
            _row_rules(
                s.landing_pads,
                "landing_pads",
                record_key(),
                [
                    ("enum:status", outside("status", STATUSES)),
                    ("enum:landing_type", outside("landing_type", LANDING_TYPES)),
                ],
            ),
        ]
    )


def audit_unique_keys(s: Staged) -> DataFrame:
    """All natural keys in one grouping: (table, rule, value) is the key, so
    a single shuffle with map-side partial counts serves every table."""
    frames = _frames(s)
    values = [
        frames[t][0].select(F.lit(t).alias("table_name"), F.lit(f"unique:{c}").alias("rule"), F.col(c).alias("row_key"))
        for t, c in UNIQUE.items()
    ] + [
        s.launch_cores.select(
            F.lit("launch_cores").alias("table_name"),
            F.lit("unique:serial_id").alias("rule"),
            F.when(F.col("serial_id").isNotNull(), F.concat_ws(":", F.col("ord").cast("string"), "serial_id")).alias(
                "row_key"
            ),
        ),
        s.payload_customers.select(
            F.lit("payload_belonging").alias("table_name"),
            F.lit("unique:customer").alias("rule"),
            F.when(F.col("name").isNotNull(), F.concat_ws(":", F.col("ord").cast("string"), "name")).alias("row_key"),
        ),
    ]
    return (
        _union(values)
        .where(F.col("row_key").isNotNull())
        .groupBy("table_name", "rule", "row_key")
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )


# Foreign keys: (child table, referencing column, parent table, parent key).
REFERENCES = [
    ("launches", "rocket_name", "rockets", "name"),
    ("launches", "launch_pad_name", "launch_pads", "name"),
    ("launch_cores", "serial_id", "cores", "serial_id"),
    ("launch_cores", "landing_pad_name", "landing_pads", "name"),
    ("launch_payloads", "payload_name", "payloads", "name"),
    ("missions", "payload_name", "payloads", "name"),
]


def audit_foreign_keys(s: Staged) -> DataFrame:
    """Every reference checked in one anti-join against all parent keys,
    keyed by (parent table, value)."""
    frames = _frames(s)
    children = {
        "launches": (s.launches, record_key()),
        "launch_cores": (s.launch_cores, element_key()),
        "launch_payloads": (s.launch_payloads, element_key()),
        "missions": (s.mission_payloads.where(F.col("pos").isNotNull()), element_key()),
    }
    refs = _union(
        [
            children[t][0]
            .where(F.col(c).isNotNull())
            .select(
                F.lit(t).alias("table_name"),
                F.lit(f"fk:{c}").alias("rule"),
                children[t][1].alias("row_key"),
                F.lit(parent).alias("parent"),
                F.col(c).alias("value"),
            )
            for t, c, parent, _ in REFERENCES
        ]
    )
    parents = _union(
        [
            frames[parent][0].select(F.lit(parent).alias("parent"), F.col(key).alias("value"))
            for parent, key in sorted({(p, k) for _, _, p, k in REFERENCES})
        ]
    ).where(F.col("value").isNotNull())
    return refs.join(parents, ["parent", "value"], "left_anti").select("table_name", "rule", "row_key")


def audit_mandatory_children(s: Staged) -> DataFrame:
    payload_names = s.payloads.select(F.col("name").alias("first")).where(F.col("first").isNotNull()).distinct()
    firsts = s.missions.select("ord", F.get(F.col("payload_ids"), 0).alias("first"), "payload_ids")
    known_first = firsts.join(payload_names.withColumn("_known", F.lit(True)), "first", "left")
    missions = _row_rules(
        known_first,
        "missions",
        record_key(),
        [
            (
                "child:first_payload",
                F.col("payload_ids").isNull()
                | (F.size("payload_ids") == 0)
                | F.col("first").isNull()
                | F.col("_known").isNull(),
            )
        ],
    )
    launches = _row_rules(
        s.launch_core_lists,
        "launches",
        record_key(),
        [("child:core", F.col("cores").isNull() | (F.size("cores") == 0))],
    )
    payloads = _row_rules(
        s.payloads,
        "payloads",
        record_key(),
        [("child:customer", F.col("customers").isNull() | (F.size("customers") == 0))],
    )
    return _union([missions, launches, payloads])


def audit_pad_counters(s: Staged) -> DataFrame:
    return _union(
        [
            _row_rules(
                s.launch_pads,
                "launch_pads",
                record_key(),
                [("check:counters", F.coalesce(F.col("successful_launches") > F.col("attempted_launches"), F.lit(False)))],
            ),
            _row_rules(
                s.landing_pads,
                "landing_pads",
                record_key(),
                [("check:counters", F.coalesce(F.col("successful_landings") > F.col("attempted_landings"), F.lit(False)))],
            ),
        ]
    )


def audit_launch_dates(s: Staged) -> DataFrame:
    return _row_rules(
        s.launches,
        "launches",
        record_key(),
        [("check:static_fire", F.coalesce(F.col("static_fire_date") >= F.col("launch_date"), F.lit(False)))],
    )


def _row_level_rules(s: Staged) -> dict[str, list[tuple[str, Column]]]:
    """Every row-level rule of every audit, per staged table."""
    rules: dict[str, list[tuple[str, Column]]] = {}
    for t, cols in REQUIRED.items():
        rules.setdefault(t, []).extend((f"required:{c}", F.col(c).isNull()) for c in cols)
    for t, limits in LENGTHS.items():
        rules.setdefault(t, []).extend(
            (f"length:{c}", F.coalesce(F.length(F.rtrim(c)) > n, F.lit(False))) for c, n in limits.items()
        )
    for t in ("cores", "launch_pads", "landing_pads"):
        rules[t].append(("enum:status", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES)))
    rules["landing_pads"].append(
        ("enum:landing_type", F.col("landing_type").isNotNull() & ~F.col("landing_type").isin(*LANDING_TYPES))
    )
    rules["launch_pads"].append(
        ("check:counters", F.coalesce(F.col("successful_launches") > F.col("attempted_launches"), F.lit(False)))
    )
    rules["landing_pads"].append(
        ("check:counters", F.coalesce(F.col("successful_landings") > F.col("attempted_landings"), F.lit(False)))
    )
    rules["launches"].append(
        ("check:static_fire", F.coalesce(F.col("static_fire_date") >= F.col("launch_date"), F.lit(False)))
    )
    return rules


AUDITS = {
    "audit_required": audit_required,
    "audit_lengths": audit_lengths,
    "audit_enums": audit_enums,
    "audit_unique_keys": audit_unique_keys,
    "audit_foreign_keys": audit_foreign_keys,
    "audit_mandatory_children": audit_mandatory_children,
    "audit_pad_counters": audit_pad_counters,
    "audit_launch_dates": audit_launch_dates,
}


def all_violations(s: Staged) -> DataFrame:
    """The detailed rows of every audit. Row-level rules of all audits run in
    one pass per staged table; keys, references and children follow."""
    frames = _frames(s)
    row_level = [_row_rules(frames[t][0], t, frames[t][1], rules) for t, rules in _row_level_rules(s).items()]
    return _union(row_level + [audit_unique_keys(s), audit_foreign_keys(s), audit_mandatory_children(s)])


def summarize(violations: DataFrame) -> DataFrame:
    """Violations per (table_name, rule)."""
    return violations.groupBy("table_name", "rule").agg(F.count("*").alias("violations"))
