"""Archived webhook deliveries: decoding, authentication and change events.

A delivery body is JSON, or a form whose `payload` field holds the JSON. Payloads
are parsed once into a VARIANT column and fields are read from it by path, so every
forge's event shape is handled by built-in expressions in one projection.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buildlens.functions import running_max

MAX_BODY_BYTES = 25 * 1024 * 1024
FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"
ZERO_SHA = "0" * 40


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery with ok, reason (too_large, not_json, not_object) and the
    payload object as a VARIANT column `payload` (null unless ok)."""
    text = F.col("body").cast("string")
    utf8 = F.is_valid_utf8(text)
    is_form = F.col("content_type").startswith(FORM_CONTENT_TYPE)
    # The first form field whose decoded name is `payload`; its decoded value is the JSON.
    payload_field = F.try_element_at(
        F.filter(F.split(text, "&", -1),
                 lambda f: F.try_url_decode(F.substring_index(f, "=", 1)) == "payload"),
        F.lit(1),
    )
    with_field = deliveries.withColumn("_pf", F.when(is_form & utf8, payload_field))
    form_value = F.when(
        F.instr("_pf", "=") > 0, F.try_url_decode(F.expr("substr(_pf, instr(_pf, '=') + 1)"))
    )
    with_text = with_field.withColumn(
        "_json_text",
        F.when(~utf8, F.lit(None)).when(is_form, F.when(form_value != "", form_value)).otherwise(text),
    ).drop("_pf")
    parsed = with_text.withColumn("_v", F.try_parse_json("_json_text"))
    too_large = F.octet_length("body") > MAX_BODY_BYTES
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(too_large, "too_large")
        .when(F.col("_v").isNull(), "not_json")
        .when(~is_object, "not_object")
    )
    return parsed.withColumn("reason", reason).select(
        *deliveries.columns,
        F.col("reason").isNull().alias("ok"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("_v")).alias("payload"),
    )


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The public shape of decoded deliveries: seq, ok, reason and the JSON text."""
    return decoded.select(
        "seq", "ok", "reason", F.when(F.col("ok"), F.to_json("payload")).alias("json")
    )


def _get(path: str, dtype: str = "string") -> Column:
    return F.try_variant_get("payload", path, dtype)


def _repo_id(path: str) -> Column:
    return _get(f"{path}.id", "string")


def push_events(decoded: DataFrame) -> DataFrame:
    """Branch pushes of the three forges as change events.

    Keeps refs under refs/heads/ with a non-empty head that is not all zeros (and,
    on GitHub, not a deletion). The message is GitHub's head_commit message, GitLab's
    message of the commit matching the head, or Gitea's first commit message, else
    its second.
    """
    forge = F.col("forge")
    is_push = (
        ((forge.isin("github", "gitea")) & (F.col("event_type") == "push"))
        | ((forge == "gitlab") & (F.col("event_type") == "Push Hook"))
    )
    ref, after = _get("$.ref"), _get("$.after")
    commits = F.try_variant_get("payload", "$.commits", "array<struct<id:string,message:string>>")
    gitlab_message = F.try_element_at(F.filter(commits, lambda c: c["id"] == after), F.lit(1))["message"]
    gitea_message = F.coalesce(
        F.try_element_at(commits, F.lit(1))["message"], F.try_element_at(commits, F.lit(2))["message"]
    )
    message = (
        F.when(forge == "github", _get("$.head_commit.message"))
        .when(forge == "gitlab", gitlab_message)
        .otherwise(gitea_message)
    )
    deleted = F.coalesce(_get("$.deleted", "boolean"), F.lit(False))
    keep = (
        F.col("ok") & is_push & F.coalesce(ref.startswith("refs/heads/"), F.lit(False))
        & F.coalesce((after != "") & (after != ZERO_SHA), F.lit(False))
        & ~((forge == "github") & deleted)
    )
    return decoded.where(keep).select(
        "seq", F.lit("change").alias("kind"), "forge",
        F.when(forge == "gitlab", _repo_id("$.project")).otherwise(_repo_id("$.repository")).alias("forge_repo_id"),
        F.expr("substr(try_variant_get(payload, '$.ref', 'string'), 12)").alias("branch"),
        after.alias("commit_sha"), message.alias("commit_message"),
        F.lit(None).cast("bigint").alias("pr_number"), F.lit(None).cast("string").alias("pr_author"),
        F.lit(None).cast("string").alias("base_sha"), F.lit(None).cast("bigint").alias("build_id"),
    )


def pr_events(decoded: DataFrame) -> DataFrame:
    """Pull and merge request deliveries as change or pr_closed events.

    Opening, reopening, a new head and (GitHub, Gitea) a retarget give a change; an
    unmerged close gives pr_closed; merges and other edits give nothing. GitLab updates
    count only when they carry oldrev, and its reopen names no author. The branch is
    the base branch and a change's message is empty.
    """
    forge = F.col("forge")
    gl = forge == "gitlab"
    is_pr = ((forge.isin("github", "gitea")) & (F.col("event_type") == "pull_request")) | (
        gl & (F.col("event_type") == "Merge Request Hook")
    )
    action = F.when(gl, _get("$.object_attributes.action")).otherwise(_get("$.action"))
    number = F.when(gl, _get("$.object_attributes.iid", "bigint")).otherwise(_get("$.pull_request.number", "bigint"))
    merged = F.coalesce(_get("$.pull_request.merged", "boolean"), F.lit(False))
    # A retarget carries the old base under changes.base (GitHub) or changes.ref (Gitea).
    falsy = ["null", "{}", "[]", '""', "false", "0"]
    retarget = F.coalesce(
        F.when(_get("$.changes.base", "variant").isNotNull(),
               ~F.to_json(_get("$.changes.base", "variant")).isin(falsy)),
        F.lit(False),
    ) | F.coalesce(
        F.when(_get("$.changes.ref", "variant").isNotNull(),
               ~F.to_json(_get("$.changes.ref", "variant")).isin(falsy)),
        F.lit(False),
    )
    sync = F.when(forge == "gitea", F.lit("synchronized")).otherwise(F.lit("synchronize"))
    hub_change = action.isin("opened", "reopened") | (action == sync) | ((action == "edited") & retarget)
    lab_change = action.isin("open", "reopen") | (
        (action == "update") & F.coalesce(_get("$.object_attributes.oldrev") != "", F.lit(False))
    )
    kind = (
        F.when(gl & (action == "close"), "pr_closed")
        .when(gl & lab_change, "change")
        .when(~gl & (action == "closed") & ~merged, "pr_closed")
        .when(~gl & hub_change, "change")
    )
    author = F.when(
        gl, F.when(action != "reopen", _get("$.user.username"))
    ).otherwise(_get("$.pull_request.user.login"))
    rows = decoded.where(F.col("ok") & is_pr).select(
        "seq", kind.alias("kind"), "forge",
        F.when(gl, _repo_id("$.project")).otherwise(_repo_id("$.repository")).alias("forge_repo_id"),
        F.when(gl, _get("$.object_attributes.target_branch")).otherwise(_get("$.pull_request.base.ref")).alias("branch"),
        F.when(gl, _get("$.object_attributes.last_commit.id")).otherwise(_get("$.pull_request.head.sha")).alias("commit_sha"),
        number.alias("pr_number"),
        author.alias("pr_author"),
        F.when(~gl, _get("$.pull_request.base.sha")).alias("base_sha"),
    )
    return rows.where(F.col("kind").isNotNull() & F.col("pr_number").isNotNull()).select(
        "seq", "kind", "forge", "forge_repo_id", "branch", "commit_sha",
        F.when(F.col("kind") == "change", F.lit("")).alias("commit_message"),
        "pr_number", "pr_author", "base_sha",
    )


def rerun_events(decoded: DataFrame) -> DataFrame:
    """GitHub check re-run requests: the sha, and for a check run the build id (an
    all-digit external id) and the check name."""
    is_check = (F.col("forge") == "github") & F.col("event_type").isin("check_run", "check_suite")
    run = F.col("event_type") == "check_run"
    external = F.when(run, _get("$.check_run.external_id"))
    return decoded.where(F.col("ok") & is_check & (_get("$.action") == "rerequested")).select(
        "seq", F.lit("rerun").alias("kind"), _repo_id("$.repository").alias("forge_repo_id"),
        F.when(run, _get("$.check_run.head_sha")).otherwise(_get("$.check_suite.head_sha")).alias("commit_sha"),
        F.when(external.rlike("^[0-9]+$"), external.try_cast("bigint")).alias("build_id"),
        F.when(run, _get("$.check_run.name")).alias("name"),
    )


def change_events(decoded: DataFrame) -> DataFrame:
    """Push, PR and re-run events in one event schema."""
    push = push_events(decoded)
    prs = pr_events(decoded).withColumn("build_id", F.lit(None).cast("bigint"))
    reruns = rerun_events(decoded).select(
        "seq", "kind", F.lit("github").alias("forge"), "forge_repo_id",
        F.lit(None).cast("string").alias("branch"), "commit_sha",
        F.lit(None).cast("string").alias("commit_message"), F.lit(None).cast("bigint").alias("pr_number"),
        F.lit(None).cast("string").alias("pr_author"), F.lit(None).cast("string").alias("base_sha"),
        "build_id", "name",
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [push, prs, reruns]
    )


# HMAC-SHA256 (RFC 2104) is composed from sha2: H((K ^ opad) || H((K ^ ipad) || m)),
# with the key padded to the 64-byte block (or hashed first when longer).
_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256_hex(inner_pad: Column, outer_pad: Column, message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(inner_pad, message), 256))
    return F.sha2(F.concat(outer_pad, inner), 256)


def verify_signatures(spark: SparkSession, decoded: DataFrame, github_key: bytes | None = None,
                      gitlab_token: str | None = None,
                      gitea_keys: dict[str, str | bytes] | None = None) -> DataFrame:
    """Whether each delivery's signature authenticates its body.

    GitHub: 'sha256=' and the hex HMAC-SHA256 of the raw body under the shared key.
    Gitea: the hex HMAC-SHA256 under the key of the repository named in the body.
    GitLab: the token itself. A missing or empty key means invalid. The per-repository
    keys are configuration, bounded by the number of configured repositories, and are
    broadcast.
    """
    forge = F.col("forge")
    sig = F.col("signature")
    if github_key:
        ipad, opad = _pads(github_key)
        github_ok = sig == F.concat(F.lit("sha256="), hmac_sha256_hex(F.lit(ipad), F.lit(opad), F.col("body")))
    else:
        github_ok = F.lit(False)
    gitlab_ok = (sig == F.lit(gitlab_token)) if gitlab_token else F.lit(False)
    rows = decoded.withColumn("_repo", _repo_id("$.repository"))
    keyed = [
        (repo, *_pads(key.encode() if isinstance(key, str) else key))
        for repo, key in (gitea_keys or {}).items() if key
    ]
    if keyed:
        keys = F.broadcast(spark.createDataFrame(keyed, "_repo string, _ipad binary, _opad binary"))
        rows = rows.join(keys, "_repo", "left")
        gitea_ok = F.coalesce(
            F.col("_ipad").isNotNull() & (sig == hmac_sha256_hex(F.col("_ipad"), F.col("_opad"), F.col("body"))),
            F.lit(False),
        )
    else:
        gitea_ok = F.lit(False)
    valid = (
        F.when(forge == "github", github_ok)
        .when(forge == "gitea", gitea_ok)
        .when(forge == "gitlab", gitlab_ok)
        .otherwise(F.lit(False))
    )
    return rows.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_repo", "_ipad", "_opad")


def dedupe_deliveries(deliveries: DataFrame, horizon_seconds: int = 24 * 3600) -> DataFrame:
    """Flag redelivered webhooks: a non-empty GUID seen on an earlier delivery (lower
    seq) received no more than the horizon before this one. Empty GUIDs are never
    duplicates and are kept out of the per-GUID ordering altogether.

    The latest earlier receipt is a running maximum over the GUID's deliveries in
    which each delivery asks just before it records its own time, so a GUID
    redelivered very often spans many tasks instead of one window partition."""
    keyed = deliveries.where(F.col("guid") != "").select("seq", "guid", "received_at")
    asks = keyed.select("*", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp").alias("_at"))
    seen = keyed.select("*", F.lit(1).alias("_kind"), F.col("received_at").alias("_at"))
    latest = running_max(asks.unionByName(seen), "_at", [F.col("seq"), F.col("_kind")], ["guid"], name="_last")
    keyed = latest.where(F.col("_kind") == 0).select(
        "seq", "guid",
        F.coalesce(
            F.col("_last") >= F.col("received_at") - F.make_dt_interval(secs=F.lit(horizon_seconds)),
            F.lit(False),
        ).alias("duplicate"),
    )
    empty = deliveries.where(F.col("guid") == "").select("seq", "guid", F.lit(False).alias("duplicate"))
    return keyed.unionByName(empty)
