def rows_of(df):
    """Rows of a DataFrame as sorted tuples, nulls last, for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
