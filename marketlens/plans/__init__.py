"""Jobs that chain operators into whole plans: features, sync, news, signals, views."""
