"""Convert chat logs to canonical JSON, with tool calls linked to results, ordered and validated.

A *messages* table has ``conv_id``, ``turn``, ``role`` and ``text`` columns. A row with a ``tool``
value is a call, with a ``call_id``, JSON ``arguments`` and dependency IDs in ``depends_on``. A row
with the role ``tool`` is the result of the call with the same ``call_id``. IDs are scoped to a
conversation, and logs without tool use may omit the four tool columns. Only built-in functions
are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from offermill.frames import record
from offermill.functions.json_text import is_json_object
from offermill.functions.values import null_to_zero
from offermill.llm.json_schema import Schema, violations
from offermill.llm.tables import let, lookup, stored, stored_with_total

_TOOL_COLUMNS = {
    "call_id": "string",
    "tool": "string",
    "arguments": "string",
    "depends_on": "array<string>",
}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Link tool calls to their results, then serialize and validate each message.

    Returns ``conv_id``, ``place``, ``is_call``, canonical ``json`` and ``problems`` per message.
    Sorting by ``place`` gives the log order, except that a call follows the results of all its
    dependencies and a result directly follows its call. Null turns sort first, null conversation
    IDs form one conversation, and ties are broken by content hash.

    No messages are dropped. Validation errors go in ``problems``: ``missing_id``, ``duplicate_id``,
    ``no_result``, ``orphan_result``, ``duplicate_result``, ``unknown_dependency``,
    ``cyclic_dependency`` (the call keeps its logged position), ``unknown_tool``,
    ``invalid_arguments``, or violations of the tool's schema in ``tools``.
    Canonical JSON has sorted keys, no whitespace and no null fields outside the arguments.
    """
    normalized_df = _normalize_messages(messages)
    is_call = col("is_call")
    is_result = col("is_result")
    is_linked = (is_call | is_result) & col("call.call_id").isNotNull()
    calls = normalized_df.where(is_linked & is_call)
    call_stats = calls.groupBy("call").agg(
        F.min("turn").alias("call_turn"), count("*").alias("calls")
    )
    result_counts = (
        normalized_df.where(is_linked & is_result)
        .groupBy("call")
        .agg(count("*").alias("results"))
    )
    links = stored(
        call_stats.join(result_counts.hint("shuffle_hash"), "call", "full"), "calls"
    )
    call_lookup = lookup(
        links.join(_resolve_dependency_order(calls, links), "call", "left")
    )
    joined_df = normalized_df.where(is_linked).join(call_lookup, "call")
    joined_df = joined_df.unionByName(
        normalized_df.where(~is_linked), allowMissingColumns=True
    )

    arguments = when(is_json_object(col("arguments")), try_parse_json("arguments"))
    serialized_df = joined_df.withColumn("parsed", arguments).withColumn(
        "json", _message_json()
    )
    sort_key = record(
        turn=coalesce("due.turn", "call_turn", "turn"),
        level=null_to_zero("due.level"),
        lane=when(is_linked, xxhash64("call.call_id")),
        call_id=when(is_linked, col("call.call_id")),
        is_result=is_result,
        logged_turn=col("turn"),
        content=xxhash64("json"),
    )
    return serialized_df.select(
        "call.conv_id",
        sort_key.alias("place"),
        "is_call",
        "json",
        _validation_errors(tools).alias("problems"),
    )


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    part_turns: int = 64,
    part_messages: int = 512,
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into ordered ``{"messages":[...]}`` records.

    Each record has ``conv_id``, ``part``, ``n_messages``, ``n_calls``, the distinct ``problems``,
    ``valid`` and ``json``. Conversations are chunked every ``part_turns`` turns, and chunks with
    more than ``part_messages`` messages are split further to bound task memory. ``part`` orders
    the records of a conversation, and a call is always in the same record as its result.
    """
    sort_key = col("place")
    chunk_key = struct("conv_id", floor(sort_key["turn"] / part_turns).alias("number"))
    linked_df = link_tool_calls(messages, tools).withColumn("stretch", chunk_key)
    oversized_chunks = lookup(
        linked_df.groupBy("stretch").count().where(col("count") > part_messages)
    )
    bucket_width = 2.0**64 * part_messages / col("count")
    subchunk_key = array(
        sort_key["turn"],
        sort_key["level"],
        floor(sort_key["lane"] / bucket_width),
        when(sort_key["lane"].isNull(), sort_key["is_result"].cast("int")),
        when(sort_key["lane"].isNull(), floor(sort_key["content"] / bucket_width)),
    )
    part_key = concat(
        array("stretch.number"),
        when(col("count").isNotNull(), subchunk_key).otherwise(array()),
    )
    ordered_json = array_join(
        sort_array(collect_list(struct("place", "json")))["json"], ","
    )
    errors = sort_array(array_distinct(flatten(collect_list("problems"))))
    return (
        linked_df.join(oversized_chunks, "stretch", "left")
        .groupBy("conv_id", part_key.alias("part"))
        .agg(
            count("*").alias("n_messages"),
            count_if("is_call").alias("n_calls"),
            errors.alias("problems"),
            (size(errors) == 0).alias("valid"),
            concat(lit('{"messages":['), ordered_json, lit("]}")).alias("json"),
        )
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    tool_cols = {
        name: (col(name) if name in messages.columns else lit(None)).cast(data_type)
        for name, data_type in _TOOL_COLUMNS.items()
    }
    is_result = col("role").eqNullSafe("tool")
    is_call = tool_cols["tool"].isNotNull() & ~is_result
    return messages.select(
        record(conv_id=col("conv_id"), call_id=tool_cols["call_id"]).alias("call"),
        col("turn").cast("long"),
        col("role").cast("string"),
        col("text").cast("string"),
        is_call.alias("is_call"),
        is_result.alias("is_result"),
        tool_cols["tool"].alias("tool"),
        when(is_call, coalesce(tool_cols["arguments"], lit("{}"))).alias("arguments"),
        tool_cols["depends_on"].alias("depends_on"),
    )


def _resolve_dependency_order(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the topological position (``due``) and error flags of calls in the dependency graph.

    Each call starts at its logged turn and is moved one level after its latest dependency until
    convergence. An already ordered log therefore takes one iteration, regardless of chain length.
    Each call tracks the chain of ancestors that delayed it; a repeated call in that chain means it
    is in or downstream of a cycle. A call also reads the state of its chain's head directly
    (pointer jumping), so the chain doubles every iteration, and a chain of n calls logged in
    reverse takes O(log n) iterations.
    """
    known_calls = links.where(col("calls").isNotNull()).select("call", "call_turn")
    dependencies = calls.select(
        "call", explode(array_compact("depends_on")).alias("id")
    ).select(
        "call", record(conv_id=col("call.conv_id"), call_id=col("id")).alias("needs")
    )
    edges = stored(
        dependencies.distinct().join(
            known_calls.select(col("call").alias("needs"), lit(True).alias("exists")),
            "needs",
            "left",
        ),
        "dependencies",
    )
    endpoints = array(
        record(call=col("call"), dangling=col("exists").isNull()),
        record(call=col("needs"), dangling=lit(False)),
    )
    dangling = bool_or("dangling").alias("dangling")
    vertices = edges.select(inline(endpoints)).groupBy("call").agg(dangling)
    initial_state = record(
        cyclic=lit(False),
        due=record(turn=col("call_turn"), level=lit(0)),
        pushers=array().cast("array<string>"),
    )
    initial_df = vertices.join(known_calls, "call").select(
        "call", "dangling", initial_state.alias("state"), lit(True).alias("moved")
    )
    states, num_updated = stored_with_total(initial_df, "call-order", col("moved"))
    state, update = col("state"), col("push")
    ancestors = concat(state["pushers"], "chain")
    path = array_append(ancestors, col("call.call_id"))
    candidate_state = record(
        cyclic=state["cyclic"] | (size(array_distinct(path)) < size(path)),
        due=record(turn=state["due"]["turn"], level=size(ancestors)),
        pushers=ancestors,
    )
    is_cyclic_or_later = update["cyclic"] | (update["due"] > state["due"])
    should_update = update.isNotNull() & ~state["cyclic"] & is_cyclic_or_later
    direct_chains = edges.select("call", array("needs.call_id").alias("chain"))
    while num_updated:
        delayed_states = states.where(state["due"]["level"] > 0)
        shortcuts = delayed_states.select("call", state["pushers"].alias("chain"))
        updates = (
            _with_head_state(direct_chains, states.where("moved"))
            .union(_with_head_state(shortcuts.where(size("chain") > 1), delayed_states))
            .groupBy("call")
            .agg(F.max(candidate_state).alias("push"))
        )
        next_states = states.join(updates, "call", "left").select(
            "call",
            "dangling",
            when(should_update, update).otherwise(state).alias("state"),
            should_update.alias("moved"),
        )
        states, num_updated = stored_with_total(next_states, "call-order", col("moved"))
    return states.select(
        "call",
        "dangling",
        "state.cyclic",
        when(~state["cyclic"], state["due"]).alias("due"),
    )


def _with_head_state(chains: DataFrame, states: DataFrame) -> DataFrame:
    """Inner-join each ``call`` and ``chain`` to the ``state`` of the chain's first call."""
    head_key = record(conv_id=col("call.conv_id"), call_id=get("chain", 0))
    head_states = states.select(col("call").alias("head"), "state")
    return chains.withColumn("head", head_key).join(head_states, "head")


def _message_json() -> Column:
    """Serialize a message, keeping arguments that are not a JSON object as the raw string."""
    call = record(
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        id=col("call.call_id"),
        name=col("tool"),
    )
    message = record(
        content=col("text"),
        role=col("role"),
        tool_call_id=when(col("is_result"), col("call.call_id")),
        tool_calls=when(col("is_call"), array(call)),
    )
    return to_json(message, {"ignoreNullFields": "true"})


def _validation_errors(tools: Mapping[str, Schema]) -> Column:
    is_call = col("is_call")
    is_result = col("is_result")
    tool = col("tool")
    error_conditions = {
        "missing_id": (is_call | is_result) & col("call.call_id").isNull(),
        "duplicate_id": is_call & (col("calls") > 1),
        "no_result": is_call & col("results").isNull(),
        "orphan_result": is_result & col("calls").isNull(),
        "duplicate_result": is_result & (col("results") > 1),
        "unknown_dependency": is_call & col("dangling"),
        "cyclic_dependency": is_call & col("cyclic"),
        "unknown_tool": is_call & ~tool.isin(list(tools)),
        "invalid_arguments": is_call & col("parsed").isNull(),
    }

    def validate_arguments(arguments: Column) -> Column:
        checks = (
            when(tool == name, violations(arguments, tools[name])) for name in tools
        )
        return coalesce(*checks, array().cast("array<string>"))

    errors = array(
        *(when(condition, name) for name, condition in error_conditions.items())
    )
    return concat(array_compact(errors), let(col("parsed"), validate_arguments))
