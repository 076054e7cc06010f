"""robots.txt as tables: rule rows, agent groups and per-URL decisions.

Parsing is built-in Spark: ``split`` + ``posexplode`` turns a body into
numbered lines, and window functions partitioned by origin assign lines to
groups. A robots file is bounded in size, so each window partition is small
however many origins there are.

Decisions follow RFC 9309: the group naming the agent (case-insensitive)
else the ``*`` group; the longest matching pattern wins and Allow wins a tie;
``*`` matches any text and a final ``$`` anchors the end; no match, no
group, no file or a 4xx status allows; a 5xx status refuses everything.
Patterns and paths are compared with escapes in upper-case hex and non-ASCII
text percent-encoded, the same normalisation as URL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sifter.functions.urls import encode_component, with_url_columns

_WS = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"


def _trim(c):
    return F.regexp_replace(c, _WS, "")


def robots_lines(robots_files: DataFrame) -> DataFrame:
    """Numbered, comment-stripped ``name: value`` lines of 2xx robots bodies."""
    ok = robots_files.where(F.col("status").between(200, 299) & F.col("body").isNotNull())
    lines = ok.select(
        "origin",
        F.posexplode(F.split(F.col("body"), r"\r\n|\r|\n")).alias("pos", "raw"),
    )
    text = F.regexp_replace(F.col("raw"), r"#.*$", "")
    has_colon = F.instr(text, ":") > 0
    name = F.lower(_trim(F.substring_index(text, ":", 1)))
    value = _trim(F.substring(text, F.instr(text, ":") + 1, 1 << 30))
    return lines.select(
        F.lower(F.col("origin")).alias("origin"),
        (F.col("pos") + 1).cast("int").alias("line"),
        F.when(has_colon, name).alias("name"),
        F.when(has_colon, value).alias("value"),
    )


def _grouped(robots_files: DataFrame) -> DataFrame:
    lines = robots_lines(robots_files)
    kind = (
        F.when(F.col("name") == "user-agent", F.lit("agent"))
        .when(F.col("name").isin("allow", "disallow"), F.lit("rule"))
    )
    lines = lines.withColumn("kind", kind)
    w_prev = Window.partitionBy("origin").orderBy("line").rowsBetween(
        Window.unboundedPreceding, -1
    )
    w_run = Window.partitionBy("origin").orderBy("line").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prev_kind = F.last("kind", ignorenulls=True).over(w_prev)
    starts = (F.col("kind") == "agent") & (prev_kind.isNull() | (prev_kind == "rule"))
    lines = lines.withColumn("starts", F.when(starts, 1).otherwise(0))
    return lines.withColumn("grp", F.sum("starts").over(w_run))


def robots_agents(robots_files: DataFrame, grouped: DataFrame | None = None) -> DataFrame:
    """(origin, grp, agent): the agents each group names, lower case."""
    g = grouped if grouped is not None else _grouped(robots_files)
    return (
        g.where((F.col("kind") == "agent") & (F.col("grp") > 0))
        .select("origin", "grp", F.lower(F.col("value")).alias("agent"))
        .distinct()
    )


def parse_robots_rules(robots_files: DataFrame, grouped: DataFrame | None = None) -> DataFrame:
    """One row per (origin, agent, allow/disallow line with a value).

    Columns: origin, agent, line, directive, pattern.
    """
    g = grouped if grouped is not None else _grouped(robots_files)
    rules = g.where(
        (F.col("kind") == "rule") & (F.col("grp") > 0) & (F.col("value") != "")
    ).select("origin", "grp", "line", F.col("name").alias("directive"), F.col("value").alias("pattern"))
    agents = robots_agents(robots_files, g)
    return rules.join(agents, ["origin", "grp"]).select(
        "origin", "agent", "line", "directive", "pattern"
    )


def pattern_regex(pattern: str):
    """Java regex for a robots path pattern column, anchored at the path start."""
    norm = encode_component(pattern)
    anchored = norm.endswith("$")
    core = F.when(anchored, F.regexp_replace(norm, r"\$$", "")).otherwise(norm)
    quoted = F.regexp_replace(core, r"([\\^$.|?+()\[\]{}])", r"\\$1")
    wild = F.regexp_replace(quoted, r"\*", ".*")
    return F.concat(F.lit("^"), wild, F.when(anchored, F.lit("$")).otherwise(F.lit("")))


def pattern_prefix(pattern: str):
    """What every path that a robots pattern matches begins with: the pattern up to its first ``*`` or final ``$``."""
    return F.regexp_extract(encode_component(pattern), r"(?s)^(.*?)(?:\*.*|\$)?$", 1)


def robots_policy(robots_files: DataFrame) -> DataFrame:
    """One row per origin: fetch status, the agents its groups name and its rules.

    Columns: origin, robots_status, agents array<string>, lengths array<int>, and
    rules, a map from an agent, a line feed and a literal prefix to the rules
    (plen, allow, line, pattern, rx) of that agent that begin so. ``lengths`` are
    those of the prefixes. ``rx`` is NULL where the prefix decides alone, so that
    only patterns with ``*`` or ``$`` need a regular expression, and only for paths
    with their prefix. A robots file is small, so these are bounded; decisions then
    need one equi-join on origin and no further shuffle.
    """
    files = robots_files.select(
        F.lower(F.col("origin")).alias("origin"), F.col("status").alias("robots_status")
    )
    grouped = _grouped(robots_files)
    agents = (
        robots_agents(robots_files, grouped)
        .groupBy("origin")
        .agg(F.array_distinct(F.collect_list("agent")).alias("agents"))
    )
    rule = F.struct(
        F.length(encode_component("pattern")).alias("plen"),
        (F.col("directive") == "allow").alias("allow"),
        F.col("line"),
        F.col("pattern"),
        F.when(F.col("pattern").rlike(r"\*|\$$"), pattern_regex("pattern")).alias("rx"),
    )
    rules = parse_robots_rules(robots_files, grouped).withColumn("prefix", pattern_prefix("pattern"))
    rules = rules.groupBy("origin", "agent", "prefix").agg(F.collect_list(rule).alias("rules"))
    rules = rules.groupBy("origin").agg(
        F.collect_set(F.length("prefix")).alias("lengths"),
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\n", "agent", "prefix"), "rules"))).alias("rules"),
    )
    return files.join(agents, "origin", "left").join(rules, "origin", "left")


def deciding_rule_sql(target: str, agent: str, agents: str, lengths: str, rules: str) -> str:
    """SQL: the rule that decides for a URL (longest match, Allow on ties), or NULL."""
    group = (
        f"CASE WHEN array_contains({agents}, {agent}) THEN {agent} "
        f"WHEN array_contains({agents}, '*') THEN '*' END"
    )
    begins = f"transform({lengths}, n -> concat({group}, '\\n', left({target}, n)))"
    # One hashed comparison finds the few keys to look up among all rules.
    begun = f"flatten(transform(array_intersect({begins}, map_keys({rules})), k -> {rules}[k]))"
    return f"array_max(filter({begun}, r -> r.rx IS NULL OR regexp({target}, r.rx)))"


def decide_sql(target: str, agent: str, status: str, agents: str, lengths: str, rules: str) -> str:
    """The RFC 9309 decision as one SQL expression over a policy row."""
    return (
        f"CASE WHEN {status} BETWEEN 500 AND 599 THEN false "
        f"WHEN {status} BETWEEN 200 AND 299 THEN coalesce({deciding_rule_sql(target, agent, agents, lengths, rules)}.allow, true) "
        f"ELSE true END"
    )


def with_deciding_rule(df: DataFrame, url_col: str, agent_col, policy: DataFrame, out: str = "rule") -> DataFrame:
    """Add the deciding robots rule (struct plen, allow, line, pattern) for each URL."""
    agent = F.lower(F.col(agent_col) if isinstance(agent_col, str) else agent_col)
    keyed = with_url_columns(
        df.withColumn("__agent", agent), url_col, {"origin": "__origin", "robots_target": "__rt"}
    )
    joined = keyed.join(
        policy.select(
            F.col("origin").alias("__origin"),
            F.col("agents").alias("__agents"),
            F.col("lengths").alias("__lengths"),
            F.col("rules").alias("__rules"),
        ),
        "__origin",
        "left",
    )
    rule = deciding_rule_sql("__rt", "__agent", "__agents", "__lengths", "__rules")
    keep = [f"`{c}`" for c in df.columns if c != out]
    return joined.selectExpr(*keep, "__origin AS robots_origin", f"{rule} AS `{out}`")


def with_robots(
    df: DataFrame, url_col: str, agent_col, robots: DataFrame, out: str = "allowed", policy: bool = False
) -> DataFrame:
    """Add a boolean column: may ``agent_col`` fetch ``url_col``?

    ``robots`` is the robots_files table, or its ``robots_policy`` when
    ``policy`` is true (build the policy once when deciding many times).
    URLs that cannot be parsed get NULL.
    """
    pol = robots if policy else robots_policy(robots)
    agent = F.lower(F.col(agent_col) if isinstance(agent_col, str) else agent_col)
    keyed = with_url_columns(
        df.withColumn("__agent", agent), url_col, {"origin": "__origin", "robots_target": "__rt"}
    )
    joined = keyed.join(
        pol.select(
            F.col("origin").alias("__origin"),
            F.col("robots_status").alias("__status"),
            F.col("agents").alias("__agents"),
            F.col("lengths").alias("__lengths"),
            F.col("rules").alias("__rules"),
        ),
        "__origin",
        "left",
    )
    verdict = decide_sql("__rt", "__agent", "__status", "__agents", "__lengths", "__rules")
    keep = [f"`{c}`" for c in df.columns if c != out]
    return joined.selectExpr(
        *keep, f"CASE WHEN __origin IS NOT NULL THEN {verdict} END AS `{out}`"
    )
