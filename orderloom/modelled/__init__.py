"""The modelled layer: staging views, a sales fact and three marts, rebuilt from exports and validated by data tests."""
