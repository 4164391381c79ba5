"""DataFrame -> DataFrame building blocks, composed by the marts in ``placetrail.plans``."""
