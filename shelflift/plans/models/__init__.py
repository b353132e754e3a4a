"""Jobs that train, evaluate and apply ad exposure classifiers."""
