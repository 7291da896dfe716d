"""End-to-end jobs: load and validate the state, snapshot it, publish reports, replay commands."""
