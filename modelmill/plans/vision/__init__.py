"""Jobs that process labelled images and submitted drawings."""
