"""Chat formatting: join tool calls to their results, then order, validate and serialize messages as canonical JSON."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from airledger.functions.literals import string_array_literal
from airledger.llm.tool_schemas import conforms_to_schema
from airledger.operators.grouping import aggregate, with_column_no_pushdown
from airledger.operators.joins import lookup_join, split_skewed_keys
from airledger.operators.ordering import number_rows
from airledger.session import checkpoint

ROLES = ("system", "user", "assistant", "tool")

_CALL_FIELDS = "turn, name, arguments, depends_on"
_MESSAGE_SORT_KEYS = ("turn", "phase", "level", "answer", "call_id", "message")


def _json_object_expr(**fields: str) -> str:
    """Build SQL that serializes the given expressions as a JSON object with sorted keys and explicit nulls."""
    entries = ", ".join(f"'{key}', {value}" for key, value in sorted(fields.items()))
    return f"to_json(named_struct({entries}), map('ignoreNullFields', 'false'))"


def _call_join_key(call_id_col: str) -> str:
    """Build a join key that identifies a call across conversations. Unlike a two-column key, it is null-safe."""
    return _json_object_expr(call=call_id_col, conversation="conv_id")


def _validation_errors_expr(**conditions: str) -> str:
    error_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({error_exprs}))"


def _deduplicate_by_call_key(df: DataFrame, fields: str, alias: str) -> DataFrame:
    """Keep the minimum row per call key and flag conflicting rows. Rows with a null call id are keyed by content."""
    key_expr = f"if(call_id IS NULL, {_json_object_expr(conversation='conv_id', **{alias: f'struct({fields})'})}, {_call_join_key('call_id')})"
    row_expr = f"struct(conv_id, call_id, {fields})"
    return aggregate(
        df,
        [f"{key_expr} AS link"],
        f"min({row_expr}) AS {alias}",
        f"min({row_expr}) != max({row_expr}) AS {alias}_clashes",
    )


def _compute_dependency_levels(calls: DataFrame) -> DataFrame:
    """Compute each dependent call's topological ``level`` within its turn, and flag unmet or circular dependencies.

    Runs Kahn's algorithm on all conversations at once: each iteration resolves the calls with no pending
    dependencies. The number of iterations equals the length of the longest chain within a turn. Calls that are
    never resolved are in or downstream of a cycle, and get a null level.
    """
    dependencies = calls.selectExpr(
        "link", "call.conv_id", "call.turn", "explode(call.depends_on) AS needed_id"
    )
    dependencies = dependencies.selectExpr(
        "link", "turn", f"{_call_join_key('needed_id')} AS needed"
    )
    known_calls = calls.selectExpr(
        "link AS needed", "call.turn AS needed_turn", "true AS known"
    )
    dependencies = checkpoint(
        lookup_join(dependencies, known_calls, ["needed"], "left")
    )
    unmet = dependencies.filter(
        "known IS NULL OR struct(needed_turn AS turn) > struct(turn)"
    )
    statuses = [
        unmet.selectExpr("link", "0 AS level", "true AS unmet", "false AS circular")
    ]

    pending = dependencies.filter("known AND needed_turn <=> turn").select(
        "link", "needed"
    )
    n_pending = pending.count()
    while n_pending:
        blocked = checkpoint(
            lookup_join(
                pending, pending.selectExpr("link AS needed"), ["needed"], "left_semi"
            )
        )
        n_blocked = blocked.count()
        has_cycle = n_blocked == n_pending
        statuses.append(
            pending.selectExpr("link", f"{len(statuses)}", "false", f"{has_cycle}")
        )
        pending = blocked
        n_pending = 0 if has_cycle else n_blocked
    return aggregate(
        reduce(DataFrame.union, statuses),
        ["link"],
        "if(bool_or(circular), NULL, max(level)) AS level",
        "bool_or(unmet) AS unmet",
        "bool_or(circular) AS circular",
    )


def _matches_tool_schema(tools: Mapping[str, Mapping]) -> Column:
    """Check a call's parsed ``arguments`` against its tool's schema. The result is null for unknown tools."""
    is_valid = when(lit(False), False)
    for name, schema in tools.items():
        is_valid = is_valid.when(
            col("call.name") == name, conforms_to_schema(col("arguments"), schema)
        )
    return is_valid


def _build_tool_messages(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    calls = checkpoint(_deduplicate_by_call_key(calls, _CALL_FIELDS, "call"))
    results = _deduplicate_by_call_key(results, "content", "result")
    joined = (
        calls.join(_compute_dependency_levels(calls), "link", "left")
        .hint("shuffle_hash")
        .join(results, "link", "full")
    )
    parsed = with_column_no_pushdown(
        joined, "arguments", "try_parse_json(call.arguments)"
    )
    validated = parsed.withColumn("fits", _matches_tool_schema(tools))

    arguments_expr = "coalesce(arguments, CAST(call.arguments AS variant))"
    call_struct = f"named_struct('arguments', {arguments_expr}, 'id', call.call_id, 'name', call.name)"
    call_json = _json_object_expr(role="'assistant'", tool_call=call_struct)
    result_json = _json_object_expr(
        content="result.content",
        name="call.name",
        role="'tool'",
        tool_call_id="result.call_id",
    )
    call_errors = _validation_errors_expr(
        conflicting_calls="call_clashes",
        dependency_cycle="circular",
        invalid_arguments="arguments IS NOT NULL AND NOT fits",
        malformed_arguments="arguments IS NULL",
        missing_result="result IS NULL",
        unknown_tool="fits IS NULL",
        unmet_dependency="unmet",
    )
    result_errors = _validation_errors_expr(
        conflicting_results="result_clashes", orphan_result="call IS NULL"
    )
    messages = validated.selectExpr(
        "coalesce(call.conv_id, result.conv_id) AS conv_id",
        f"if(call IS NULL, {2**63 - 1}L, call.turn) AS turn",
        "if(circular, 1, 0) AS phase",
        "coalesce(level, 0) AS level",
        "string(coalesce(call.call_id, result.call_id)) AS call_id",
        f"""stack(2, false, call IS NOT NULL, {call_json}, {call_errors},
                     true, result IS NOT NULL, {result_json}, {result_errors}) AS (answer, given, message, problems)""",
    )
    return checkpoint(messages.filter("given").drop("given"))


def _build_text_messages(turns: DataFrame) -> DataFrame:
    errors = _validation_errors_expr(
        missing_text="text IS NULL",
        missing_turn="turn IS NULL",
        unknown_role=f"array_contains({string_array_literal(ROLES)}, role) IS NOT TRUE",
    )
    return turns.select("conv_id", "turn", "role", "text").selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "2 AS phase",
        "0 AS level",
        "string(NULL) AS call_id",
        "false AS answer",
        f"{_json_object_expr(content='text', role='role')} AS message",
        f"{errors} AS problems",
    )


def _split_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Assign each message a ``part`` number. Only multi-part conversations need a distributed sort."""
    keyed = messages.selectExpr("*", "xxhash64(conv_id) AS conversation")
    regular, skewed = split_skewed_keys(keyed, "conversation", max_messages)
    single_part = regular.selectExpr(*messages.columns, "0L AS part")
    if skewed is None:
        return single_part
    numbered = number_rows(skewed.distinct(), ["conversation"], _MESSAGE_SORT_KEYS)
    return single_part.union(
        numbered.selectExpr(*messages.columns, f"(position - 1) DIV {max_messages}")
    )


def format_chats(
    turns: DataFrame,
    calls: DataFrame | None = None,
    results: DataFrame | None = None,
    tools: Mapping[str, Mapping] | None = None,
    max_messages: int = 10_000,
) -> DataFrame:
    """Return one row per conversation: ``conv_id``, ``part``, ``chat`` (JSON), ``n_messages``, ``problems``, ``valid``.

    ``turns`` has ``conv_id, turn, role, text``. ``calls`` has ``conv_id, turn, call_id, name``, ``arguments`` (a JSON
    string) and ``depends_on`` (an array of call ids). ``results`` has ``conv_id, call_id, content``. Pass both
    ``calls`` and ``results`` or neither. Other columns are ignored. ``tools`` maps each tool name to the JSON Schema
    of its arguments.

    Within a turn, calls are sorted topologically: first those with no dependencies in that turn, ordered by id, then
    their results, then the calls that depend on them, and so on. The turn's text comes last. The JSON is canonical
    (recursively sorted keys, no whitespace, normalized decimals), so equal conversations are byte-identical.
    Conversations longer than ``max_messages`` are split across rows, so no task collects an unbounded conversation.

    Invalid conversations are still returned, with a sorted, comma-separated list of errors in ``problems``:

    - ``missing_result`` and ``orphan_result`` for a call or result with a null or unmatched id; orphans sort last
    - ``conflicting_calls`` and ``conflicting_results`` for different rows with the same id; the minimum row is kept
    - ``unknown_tool``, ``invalid_arguments``, and ``malformed_arguments`` for invalid JSON, which is kept as a string
    - ``unmet_dependency`` on an unknown or later call, and ``dependency_cycle``, whose calls sort after the turn's
      other calls
    - ``missing_text``, ``missing_turn`` and ``unknown_role``; nulls are preserved, and a null turn sorts first

    Duplicate rows are dropped, and texts in the same turn are sorted by their JSON. All rows with a null
    ``conv_id`` form one conversation.
    """
    if (calls is None) != (results is None):
        raise ValueError("calls and results must be given together")
    messages = _build_text_messages(turns)
    if calls is not None:
        calls = calls.select(
            "conv_id", "call_id", "turn", "name", "arguments", "depends_on"
        )
        results = results.select("conv_id", "call_id", "content")
        messages = messages.unionByName(
            _build_tool_messages(calls, results, tools or {})
        )
    conversations = aggregate(
        _split_conversations(messages, max_messages),
        ["conv_id", "part"],
        f"sort_array(collect_set(struct({', '.join(_MESSAGE_SORT_KEYS)}))).message AS messages",
        "sort_array(array_distinct(flatten(collect_set(problems)))) AS problems",
    )
    return conversations.selectExpr(
        "conv_id",
        "part",
        """'{"messages":[' || array_join(messages, ',') || ']}' AS chat""",
        "bigint(size(messages)) AS n_messages",
        "array_join(problems, ',') AS problems",
        "size(problems) = 0 AS valid",
    )
