"""DataFrame operators over the fleet state: reports, integrity checks, reconciliation and commands."""
