"""Query plans: the study dataflow and the named queries built on it."""
