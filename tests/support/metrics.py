"""Read execution metrics from a DataFrame's physical plan."""


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows read by its Parquet scans."""
    return count_operator_output_rows(df, "FileSourceScanExec")


def count_operator_output_rows(df, operator):
    """Execute a DataFrame and count the output rows of the given physical operator type."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == operator:
            total += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
