"""DataFrame-to-DataFrame operators: reports, KPIs, detectors, labelling, quality."""
