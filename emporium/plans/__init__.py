"""Plans that compose operators into whole jobs: the model set, the mart
build, the end-to-end run and the query catalog."""
