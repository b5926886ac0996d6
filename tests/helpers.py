import math


def rows_of(df, columns=None):
    """Rows of a DataFrame as sorted tuples (lists inside become tuples)."""
    columns = columns or df.columns
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(_plain(r[c]) for c in columns))
    return sorted(out, key=repr)


def _plain(v):
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def close(a, b, rel=1e-9, abs_=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(a, b, rel=1e-9, abs_=1e-12):
    return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
