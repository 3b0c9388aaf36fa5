"""Schemas of the grade tables. Timestamps are timezone-naive and represent UTC."""

MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, payload string, graded_at timestamp_ntz, "
    "respondent_id bigint, outlet_id bigint, channel string"
)

TABLE_SCHEMAS = {
    "grade_messages": MESSAGE_SCHEMA,
    "stored_marks": "response_id bigint, mark int, outlet_id bigint, graded_on date",
    "mark_scale": "mark bigint, satisfaction string",
    "scale_edits": "edit_id bigint, edited_at timestamp_ntz, mark bigint, satisfaction string",
    "low_mark": "mark string",
    "high_mark": "mark string",
    "routed_low": "message_id bigint, publish_day date, mark string",
    "routed_high": "message_id bigint, publish_day date, mark string",
    "outlets": "outlet_id bigint, outlet_name string, district string, outlet_kind string",
    "outlet_scales": "outlet_id bigint, mark bigint, satisfaction string",
    "respondents": "respondent_id bigint, segment string, home_outlet_id bigint, contact string, merged_into bigint",
    "respondent_edits": (
        "edit_id bigint, edited_at timestamp_ntz, respondent_id bigint, is_removal boolean, segment string"
    ),
    "route_rules": "rule_id bigint, rule_set string, priority int, route string, marks array<int>",
}
