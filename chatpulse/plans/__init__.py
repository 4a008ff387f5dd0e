"""One function per job: (spark, folder of tables) -> DataFrame."""
