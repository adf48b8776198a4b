"""Detection, matching, counting and forecasting operators over DataFrames."""
