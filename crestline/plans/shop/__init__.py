"""Item popularity and conversion jobs over the shop's behaviour events."""
