"""Declared schemas of the input tables and of the derived fact tables."""

from pyspark.sql import types as T

K = ["repo", "path"]
R = ["run_id", "iteration"]

STATS = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("issue_count", T.LongType()),
    T.StructField("test_passed", T.BooleanType()),
])

INPUTS = {
    "source_files": "repo string, path string, filename string, extension string, size_bytes bigint, "
                    "created_time timestamp, modified_time timestamp, bytes binary, error string",
    "lint_reports": "repo string, path string, linted_at timestamp, raw_output string, return_code int, "
                    "execution_time double, error string",
    "repair_runs": "run_id string, batch string, repo string, path string, test_file string, "
                   "task_description string, created_at timestamp",
    "test_logs": "run_id string, iteration int, test_file string, executed_at timestamp, raw_output string, "
                 "return_code int, execution_time double, error string",
    "responses": "run_id string, iteration int, model string, requested_at timestamp, response string, "
                 "error string",
    "run_updates": "run_id string, seq bigint, ts timestamp, step string, iteration int, code_content string, "
                   "audit struct<score:double,issue_count:bigint,test_passed:boolean>, "
                   "verdict struct<score:double,issue_count:bigint,test_passed:boolean>, is_success boolean",
    "log_files": "path string, modified_time timestamp, content string",
    "path_requests": "request_id bigint, repo string, path string, requested_at timestamp",
    "file_changes": "change_id bigint, repo string, path string, kind string, content string, "
                    "changed_at timestamp, batch string",
}

# One linter message as the JSON reports carry it.
LINT_MESSAGE = ("array<struct<type:string,module:string,obj:string,line:int,column:int,endLine:int,"
                "endColumn:int,path:string,symbol:string,message:string,`message-id`:string>>")

# One run-log entry; details values arrive as JSON text when they are not strings.
LOG_ENTRY = ("array<struct<id:string,timestamp:string,agent:string,model:string,action:string,"
             "details:map<string,string>,status:string>>")
