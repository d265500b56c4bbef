"""What the operators of an executed plan have counted."""


def counted(df, operator, metric):
    """Run ``df`` and give ``metric`` of each of its plan's operators of this name."""
    df.collect()
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        name = node.nodeName()
        if name == operator:
            found.append(node.metrics().get(metric).get().value())
        if name == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(n) for n in range(node.children().size())]
    return found
