"""Record linkage: match hospitals to counties and link duplicate hospital registrations."""
