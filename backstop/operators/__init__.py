"""DataFrame -> DataFrame operators of the exposure report and its companions."""
