"""Physical plans: what crosses a single-partition exchange, and what scans read."""

import re

from examlake.operators.positions import global_row_number
from examlake.plans import fragments, students
from examlake.plans.jobs import build_wide
from examlake.sources.tables import FRAGMENT_ORDER, read_fragment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _subtrees(plan: str, pattern: str) -> list[str]:
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if re.search(pattern, line):
            depth = len(line) - len(line.lstrip(" :+-"))
            sub = [line]
            for nxt in lines[i + 1 :]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                sub.append(nxt)
            out.append("\n".join(sub))
    return out


def test_numbering_sends_only_aggregates_to_one_partition(spark, sf001):
    df = read_fragment(spark, sf001, "frag_course").select("line_no", "co_curso")
    plan = _plan(global_row_number(df, "co_curso", "line_no", block_rows=100))
    singles = _subtrees(plan, r"Exchange SinglePartition")
    assert singles, plan
    for sub in singles:
        # The only rows gathered in one partition are per-block counts.
        assert "HashAggregate" in sub.splitlines()[1], sub


def test_windows_are_partitioned(spark, sf001):
    df = read_fragment(spark, sf001, "frag_course").select("line_no", "co_curso")
    plan = _plan(global_row_number(df, "co_curso", "line_no", block_rows=100))
    windows = [l for l in plan.splitlines() if "Window [" in l]
    raw = [w for w in windows if "row_number()" in w]
    assert raw and all("co_curso" in w and "_pos_blk" in w for w in raw)


def test_zip_queries_read_only_used_columns(spark, sf001):
    plan = students.mean_age_by_sex(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"line_no:bigint", "co_curso:int", "tp_sexo:string", "nu_idade:int"} for s in schemas)


def test_code_filter_reaches_the_scan(spark, sf001):
    plan = _plan(fragments.filter_codes(spark, sf001))
    assert "PushedFilters: [IsNotNull(co_uf_curso), In(co_uf_curso, [3201,3202])]" in plan or "In(co_uf_curso" in plan


def test_report_zip_reads_each_fragment_once(spark, sf001):
    frames = [read_fragment(spark, sf001, name) for name in FRAGMENT_ORDER]
    for strict in (True, False):
        assert _plan(build_wide(frames, strict)).count("FileScan parquet") == len(frames)
