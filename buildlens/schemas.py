"""Declared schemas of the stored CI tables and of the raw inputs.

Tables are always read with these schemas: nothing is inferred, so a changed file
layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, TS, D = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WARNING = _struct(("level", S), ("message", S), ("count", L))

PROJECTS = _struct(
    ("id", L), ("forge", S), ("forge_repo_id", S), ("owner", S), ("name", S),
    ("default_branch", S), ("url", S), ("private", B), ("enabled", B),
    ("next_build_number", L), ("created_at", TS), ("updated_at", TS),
    ("reconcile_watermark", TS),
)

BUILDS = _struct(
    ("id", L), ("project_id", L), ("number", L), ("tree_hash", S), ("commit_sha", S),
    ("branch", S), ("pr_number", L), ("pr_author", S), ("status", S),
    ("status_generation", L), ("effects_started", B), ("error", S), ("created_at", TS),
    ("started_at", TS), ("finished_at", TS), ("eval_warnings", T.ArrayType(WARNING, True)),
    ("eval_completed", B), ("effects_commit_sha", S), ("effects_branch", S),
    ("effects_pr_number", L),
)

BUILD_ATTRIBUTES = _struct(
    ("id", L), ("build_id", L), ("attr", S), ("system", S), ("drv_path", S),
    ("outputs", T.MapType(S, S, True)), ("status", S), ("cached", B), ("error", S),
    ("started_at", TS), ("finished_at", TS),
)

LOG_CHUNKS = _struct(("build_id", L), ("attr", S), ("seq", L), ("data", T.BinaryType()))

BUILD_EFFECTS = _struct(
    ("id", L), ("build_id", L), ("name", S), ("status", S), ("error", S), ("log_path", S),
    ("log_size", L), ("log_truncated", B), ("started_at", TS), ("finished_at", TS),
)

SCHEDULED_EFFECTS = _struct(
    ("project_id", L), ("schedule_name", S), ("effect", S), ("when_spec", S), ("last_run", TS),
)

FAILED_BUILDS = _struct(("project_id", L), ("derivation", S), ("timestamp", D), ("url", S))

WORK_QUEUE = _struct(
    ("id", L), ("kind", S), ("dedup_key", S), ("payload", S), ("status", S), ("error", S),
    ("created_at", TS), ("claimed_at", TS), ("finished_at", TS),
)

DELIVERIES = _struct(
    ("seq", L), ("received_at", TS), ("forge", S), ("guid", S), ("event_type", S),
    ("content_type", S), ("signature", S), ("body", T.BinaryType()),
)

EVAL_LINES = _struct(("build_id", L), ("seq", L), ("line", S))

COMMIT_EDGES = _struct(("project_id", L), ("sha", S), ("parent_sha", S))

STORE_PATHS = _struct(("path", S))

CHECK_RUNS = _struct(
    ("project_id", L), ("sha", S), ("name", S), ("attr", S), ("external_id", L), ("timestamp", D),
)

SCHEDULED_EFFECT_RUNS = _struct(
    ("id", L), ("project_id", L), ("schedule_name", S), ("effect", S), ("status", S), ("error", S),
    ("started_at", TS), ("finished_at", TS),
)

DISCOVERED_EFFECTS = _struct(("build_id", L), ("seq", L), ("name", S))

STATUS_UPDATES = _struct(
    ("seq", L), ("sent_at", TS), ("kind", S), ("build_id", L), ("name", S), ("status", S), ("generation", L), ("warnings", L),
)

TABLES: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "builds": BUILDS,
    "build_attributes": BUILD_ATTRIBUTES,
    "log_chunks": LOG_CHUNKS,
    "build_effects": BUILD_EFFECTS,
    "scheduled_effects": SCHEDULED_EFFECTS,
    "failed_builds": FAILED_BUILDS,
    "work_queue": WORK_QUEUE,
    "deliveries": DELIVERIES,
    "eval_lines": EVAL_LINES,
    "commit_edges": COMMIT_EDGES,
    "store_paths": STORE_PATHS,
    "check_runs": CHECK_RUNS,
    "scheduled_effect_runs": SCHEDULED_EFFECT_RUNS,
    "discovered_effects": DISCOVERED_EFFECTS,
}

# Columns that must never be null, and the keys that must be unique, per stored table.
REQUIRED: dict[str, list[str]] = {
    "projects": ["id", "forge", "forge_repo_id", "owner", "name", "default_branch", "url",
                 "private", "enabled", "next_build_number", "created_at", "updated_at"],
    "builds": ["id", "project_id", "number", "commit_sha", "branch", "status",
               "status_generation", "effects_started", "created_at", "eval_completed"],
    "build_attributes": ["id", "build_id", "attr", "status", "cached"],
    "build_effects": ["id", "build_id", "name", "status", "log_size", "log_truncated",
                      "started_at"],
    "scheduled_effects": ["project_id", "schedule_name", "effect", "when_spec"],
    "failed_builds": ["project_id", "derivation", "timestamp", "url"],
    "work_queue": ["id", "kind", "dedup_key", "payload", "status", "created_at"],
}

KEYS: dict[str, list[list[str]]] = {
    "projects": [["id"]],
    "builds": [["id"]],
    "build_attributes": [["id"], ["build_id", "attr"]],
    "build_effects": [["id"], ["build_id", "name"]],
    "scheduled_effects": [["project_id", "schedule_name", "effect"]],
    "failed_builds": [["project_id", "derivation"]],
    "work_queue": [["id"]],
}

# Status vocabularies.
BUILD_UNFINISHED = ["pending", "evaluating", "building"]
BUILD_FINISHED = ["succeeded", "failed", "cancelled"]
ATTR_UNFINISHED = ["pending", "building"]
# The four attribute statuses that count as a failure.
ATTR_FAILURES = ["failed", "failed_eval", "dependency_failed", "cached_failure"]
EFFECT_UNFINISHED = ["pending", "running"]

# Event rows produced by the webhook decoders.
CHANGE_EVENT = _struct(
    ("seq", L), ("kind", S), ("forge", S), ("forge_repo_id", S), ("branch", S),
    ("commit_sha", S), ("commit_message", S), ("pr_number", L), ("pr_author", S),
    ("base_sha", S), ("build_id", L),
)
