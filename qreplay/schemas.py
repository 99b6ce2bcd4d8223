"""Fixed schemas of the log, the results table and the spool format.

Schemas are declared, never inferred: every log field is text, exactly as the
database server writes it.
"""

from pyspark.sql import types as T

# The 30 fields of the server's CSV log, in file order.
LOG_COLUMNS = [
    "event_time", "user_name", "database_name", "process_id", "thread_id",
    "remote_host", "remote_port", "session_start_time", "transaction_id",
    "gp_session_id", "gp_command_count", "gp_segment", "slice_id",
    "distr_tranx_id", "local_tranx_id", "sub_tranx_id", "event_severity",
    "sql_state_code", "event_message", "event_detail", "event_hint",
    "internal_query", "internal_query_pos", "event_context",
    "debug_query_string", "error_cursor_pos", "func_name", "file_name",
    "file_line", "stack_trace",
]

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LOG_COLUMNS])

# The log table as stored: the 30 fields plus the id of the file they came from.
LOG_TABLE_COLUMNS = LOG_COLUMNS + ["file_id"]

# All records sharing these four fields belong to one command.
COMMAND_KEY = ["session_start_time", "gp_session_id", "process_id", "gp_command_count"]

# A session is identified by its start time, id and backend process.
SESSION_KEY = ["session_start_time", "gp_session_id", "process_id"]

# Columns of a replay workload, identical in session and distinct mode.
WORKLOAD_COLUMNS = [
    "user_name", "database_name", "debug_query_string", "event_detail",
    "session_id", "lane", "command_no", "query_length", "lane_size", "position",
]

RESULT_SCHEMA = T.StructType([
    T.StructField("sequence", T.LongType(), True),
    T.StructField("run_timestamp", T.TimestampNTZType(), True),
    T.StructField("userquery", T.StringType(), True),
    T.StructField("database", T.StringType(), True),
    T.StructField("statement", T.StringType(), True),
    T.StructField("query_length", T.IntegerType(), True),
    T.StructField("success", T.BooleanType(), True),
    T.StructField("output", T.StringType(), True),
    T.StructField("timestamp_start", T.TimestampNTZType(), True),
    T.StructField("timestamp_end", T.TimestampNTZType(), True),
])

# A results table that a replay writes also says where each statement stood.
RECORDED_SCHEMA = T.StructType([
    *RESULT_SCHEMA.fields,
    T.StructField("lane", T.IntegerType(), True),
    T.StructField("position", T.LongType(), True),
])

RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

# Prefix of an event_detail that carries bind values.
BIND_PREFIX = "parameters: $1 = "

# Spool time formats: the run stamp has two spaces between date and time.
RUN_STAMP_FORMAT = "yyyyMMdd  HH:mm:ss"
STATEMENT_TIME_FORMAT = "yyyyMMdd HH:mm:ss"
