"""Jobs that analyse the predictions and batch logs of previous model runs."""
