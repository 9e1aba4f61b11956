"""Standard reports over the match and delivery tables.

Names are matched exactly, null keys form their own group, and duplicate deliveries and super overs are included
unless a report says otherwise. Deliveries are pre-aggregated to one row per match (or per match and player) before
they are joined or counted by match, so raw deliveries are never shuffled on a skewed team, player or season key.
"""
