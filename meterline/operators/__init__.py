"""DataFrame -> DataFrame building blocks shared by batch jobs and streams."""
