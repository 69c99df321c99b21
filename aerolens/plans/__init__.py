"""The jobs: ingests, current booking state, destination reports, audits, networks and models."""
